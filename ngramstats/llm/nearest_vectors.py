"""Approximate nearest neighbours by cosine, over stable projections in a kd-tree.

Vectors of length one are projected to a few dimensions with normally
distributed weights. The squared distance of two projections, over that of the
vectors, follows a chi-square distribution with that many degrees of freedom.
So candidates are verified in the order of their projected distance, and the
search may stop as soon as it is improbable that a vector nearer than those
found lies further out.

The top of the kd-tree, fitted on a sample that grows with the parts, deals all vectors out into
parts of similar size, and each part holds the rest of its tree. A query first
searches its own part. What it finds there tells which other parts the same
chi-square test still leaves open, and those are searched next.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import exp, factorial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ngramstats.session import reliable_checkpoint

#: Dimensions of the projection; even, so that the chi-square distribution has a closed form.
PROJECTED = 8
#: The search stops when a nearer vector further out has less than this probability.
MISS = 0.03
#: Vectors in a part, roughly, and in a leaf of its tree, at most.
PART_ROWS, LEAF_ROWS = 20_000, 128
#: The tree's top is fitted on about so many vectors in all, or for each part if that is more. Only their projections are gathered.
SAMPLE_ROWS, SAMPLE_PART_ROWS = 20_000, 32

_ROWS = "part int, query boolean, id long, vector array<double>, reach double, home int"


def chi_square_tail(x: float, degrees: int) -> float:
    """Probability of more than ``x`` under a chi-square distribution with an even number of degrees."""
    half = x / 2
    return exp(-half) * sum(half**i / factorial(i) for i in range(degrees // 2))


def _farthest(degrees: int) -> float:
    """The squared distance of projections, over that of the vectors, beyond which the search stops."""
    low, high = 0.0, 1000.0
    while high - low > 1e-6:
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square_tail(middle, degrees) > MISS else (low, middle)
    return high


def _projection(dimensions: int) -> np.ndarray:
    return np.random.default_rng(dimensions).standard_normal((dimensions, PROJECTED))


def _matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long vectors as rows."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(axis=1, keepdims=True)  # against overflow
    scaled = vectors / largest
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


@dataclass
class TreeTop:
    """Splits of the projected space into ``2 ** depth`` parts, numbered like a heap."""

    axes: np.ndarray
    cuts: np.ndarray
    depth: int
    farthest: float

    @classmethod
    def fit(cls, points: np.ndarray, depth: int) -> TreeTop:
        axes, cuts = np.zeros(1 << depth, np.int64), np.zeros(1 << depth)
        cells = {1: points}
        for node in range(1, 1 << depth):
            own = cells.pop(node)
            axes[node] = axis = int(np.argmax(own.var(axis=0))) if len(own) else 0
            cuts[node] = cut = float(np.median(own[:, axis])) if len(own) else 0.0
            cells[2 * node], cells[2 * node + 1] = own[own[:, axis] < cut], own[own[:, axis] >= cut]
        return cls(axes, cuts, depth, _farthest(PROJECTED))

    def part(self, points: np.ndarray) -> np.ndarray:
        node = np.ones(len(points), dtype=np.int64)
        for _ in range(self.depth):
            node = 2 * node + (points[np.arange(len(points)), self.axes[node]] >= self.cuts[node])
        return (node - (1 << self.depth)).astype(np.int32)

    def open_parts(self, point: np.ndarray, reach: float) -> list[int]:
        """Parts that the stopping test leaves open for a query with a squared distance ``reach`` so far."""
        found, todo, farthest = [], [(1, np.zeros(len(point)))], reach * self.farthest
        while todo:
            node, apart = todo.pop()
            if (apart**2).sum() > farthest:
                continue
            if node >= 1 << self.depth:
                found.append(node - (1 << self.depth))
                continue
            axis, beyond = self.axes[node], point[self.axes[node]] - self.cuts[node]
            far = apart.copy()
            far[axis] = max(far[axis], abs(beyond))
            near = 2 * node + int(beyond >= 0)
            todo += [(near, apart), (near ^ 1, far)]
        return found


class PartIndex:
    """A kd-tree over the projections of one part's vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.farthest = _farthest(PROJECTED)
        unit = _unit(vectors)
        points = unit @ _projection(vectors.shape[1])
        leaves, todo = [], [np.arange(len(ids))]
        while todo:
            own = todo.pop()
            if len(own) <= LEAF_ROWS:
                leaves.append(own)
                continue
            axis = int(np.argmax(points[own].max(axis=0) - points[own].min(axis=0)))
            order = own[np.argpartition(points[own, axis], len(own) // 2)]
            todo += [order[:len(own) // 2], order[len(own) // 2:]]
        order = np.concatenate(leaves)
        self.ends = np.cumsum([0] + [len(x) for x in leaves])
        self.ids, self.vectors, self.unit = ids[order], vectors[order], unit[order]
        self.low = np.minimum.reduceat(points[order], self.ends[:-1])
        self.high = np.maximum.reduceat(points[order], self.ends[:-1])

    def search(self, own_id: int, vector: np.ndarray, k: int, reach: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and cosines of the nearest found; ``reach`` is a squared distance that k vectors are known to keep."""
        unit = _unit(vector[None])[0]
        point = unit @ _projection(len(vector))
        apart = (np.maximum(np.maximum(self.low - point, point - self.high), 0) ** 2).sum(axis=1)
        rows, found = np.zeros(0, np.int64), np.zeros(0)
        for leaf in np.argsort(apart).tolist():
            if apart[leaf] > reach * self.farthest:
                break
            a, b = self.ends[leaf], self.ends[leaf + 1]
            distance = 2 - 2 * (self.unit[a:b] @ unit)
            near = np.flatnonzero((distance <= reach + 1e-9) & (self.ids[a:b] != own_id))
            rows, found = np.r_[rows, near + a], np.r_[found, distance[near]]
            if len(found) > k:
                most = np.partition(found, k - 1)[k - 1]
                rows, found = rows[found <= most + 1e-9], found[found <= most + 1e-9]  # with all ties
            if len(found) >= k:
                reach = min(reach, max(found.max(), 0.0))
        exact = cosine(self.vectors[rows], vector)
        best = np.lexsort((self.ids[rows], -exact))[:k]
        return self.ids[rows][best], exact[best]


def cosine(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Cosines in double precision; equal vectors get equal values wherever they stand."""
    return (vectors * query).sum(axis=1) / (np.sqrt((vectors * vectors).sum(axis=1)) * np.sqrt((query * query).sum()))


def _search(rows: DataFrame, k: int) -> DataFrame:
    """Search each part's vectors, which come first, for each of its queries, which stream past."""
    def search(batches):
        part, ids, vectors, index = None, [], [], None
        for batch in batches:
            out = ([], [], [])
            numbers, is_query = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
            own, reach, matrix = batch.column(2).to_numpy(), batch.column(4).to_numpy(), _matrix(batch.column(3))
            edges = np.flatnonzero(np.r_[True, (numbers[1:] != numbers[:-1]) | (is_query[1:] != is_query[:-1]), True])
            for a, b in zip(edges[:-1], edges[1:], strict=True):
                if numbers[a] != part:
                    part, ids, vectors, index = numbers[a], [], [], None
                if not is_query[a]:
                    ids.append(own[a:b].copy())
                    vectors.append(matrix[a:b].copy())
                    continue
                if ids:
                    index, ids, vectors = PartIndex(np.concatenate(ids), np.concatenate(vectors)), [], []
                for i in range(a, b) if index else ():
                    found, score = index.search(own[i], matrix[i], k, reach[i])
                    out[0].append(np.full(len(found), own[i]))
                    out[1].append(found)
                    out[2].append(score)
            if out[0]:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in out], ["query_id", "vec_id", "score"])

    return (rows.repartition("part").sortWithinPartitions("part", "query").select("part", "query", "id", "vector", "reach")
            .mapInArrow(search, "query_id long, vec_id long, score double"))


def _usable(vector: Column) -> Column:
    """Vectors with a direction: no null or non-finite part, and not all zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~F.coalesce(bad, F.lit(True)) & F.exists(vector, lambda x: x != 0)


def _sampled_points(usable: DataFrame, dimensions: int, share: float) -> np.ndarray:
    """Projections of the different vectors among a ``share`` of the ids, chosen by hash."""
    def project(batches):
        for batch in batches:
            points = _unit(_matrix(batch.column(0))) @ _projection(dimensions)
            ends = pa.array(np.arange(len(points) + 1, dtype=np.int32) * PROJECTED)
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(ends, pa.array(points.ravel()))], ["point"])

    chosen = usable.filter(F.shiftrightunsigned(F.xxhash64("id"), 11) < share * 2.0**53).select("vector").distinct()
    points = pc.list_flatten(chosen.mapInArrow(project, "point array<double>").toArrow()["point"])
    return np.unique(points.to_numpy().reshape(-1, PROJECTED), axis=0)


def nearest_vectors(vectors: DataFrame, queries: Column, k: int = 5) -> DataFrame:
    """The ``k`` nearest other rows of each row that ``queries`` selects.

    ``vectors`` has ``vec_id`` and ``embedding``. Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``, the cosine; ties go to the
    smaller ``vec_id``. Vectors that are null, zero or hold a null or
    non-finite part take no part, nor do rows without an id or those whose
    length differs from that of the row with the smallest id. Rows that repeat
    an id and vector count once. Other columns are not looked at.
    """
    usable = vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("vector"), queries.alias("query"))
    usable = usable.filter(F.col("id").isNotNull() & _usable(F.col("vector")))
    facts = usable.agg(F.min_by(F.size("vector"), "id"), F.count("*")).first()
    if not facts[1]:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    usable = usable.filter(F.size("vector") == facts[0])
    # Of equal vectors no query can have more than k as its neighbours, and one may be its own.
    same = Window.partitionBy("vector").orderBy("id")
    candidates = usable.dropDuplicates(["id", "vector"]).withColumn("n", F.row_number().over(same)).filter(F.col("n") <= k + 1)
    depth = max(0, round(np.log2(facts[1] / PART_ROWS)))
    top = TreeTop.fit(_sampled_points(usable, facts[0], max(SAMPLE_ROWS, SAMPLE_PART_ROWS << depth) / facts[1]), depth)

    def place(batches):
        for batch in batches:
            part = top.part(_unit(_matrix(batch.column(3))) @ _projection(facts[0]))
            yield pa.RecordBatch.from_arrays([pa.array(part), *batch.columns[1:5], pa.array(part)], batch.schema.names)

    def onwards(batches):
        for batch in batches:
            points = _unit(_matrix(batch.column(3))) @ _projection(facts[0])
            homes = batch.column(0).to_numpy()
            parts = [[p for p in top.open_parts(point, reach) if p != home]
                     for point, reach, home in zip(points, batch.column(4).to_numpy(), homes, strict=True)]
            again = pa.array(np.repeat(np.arange(len(parts)), [len(p) for p in parts]))
            yield pa.RecordBatch.from_arrays([pa.array([x for p in parts for x in p], pa.int32()), *(c.take(again) for c in batch.columns[1:])], batch.schema.names)

    def row(query: bool) -> list[Column]:
        return [F.lit(0).alias("part"), F.lit(query).alias("query"), F.col("id"), F.col("vector"), F.lit(4.0).alias("reach"), F.lit(0).alias("home")]

    indexed = reliable_checkpoint(candidates.select(*row(False)).mapInArrow(place, _ROWS))
    asked = reliable_checkpoint(usable.filter("query").dropDuplicates(["id", "vector"]).select(*row(True)).mapInArrow(place, _ROWS))
    near = reliable_checkpoint(_search(indexed.union(asked), k))
    known = near.groupBy("query_id").agg(F.when(F.count("*") >= k, 2 - 2 * F.min("score")).alias("known"))
    reach = F.greatest(F.coalesce("known", F.lit(4.0)), F.lit(0.0))
    further = asked.join(known, F.col("id") == F.col("query_id"), "left").withColumn("reach", reach).select(*asked.columns).mapInArrow(onwards, _ROWS)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (near.union(_search(indexed.union(further), k)).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
