"""Hard negatives for contrastive training, by exact integer inner products.

Vectors are rounded to integers. Their products are worked out modulo a few
small primes with single-precision matrix products, which are exact as long as
no sum passes 2**24, and put together again by the Chinese remainder theorem.
So scores are exact whatever the order of summation, and ties are real ties.

Anchors go to the tasks in groups of bounded size. Each task compares its rows
with them in blocks and passes on only the best for each anchor.
"""

from __future__ import annotations

from math import isqrt, prod

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ngramstats.session import reliable_checkpoint

#: Anchors that are sent to the tasks at once, and those and other rows that are multiplied at once.
ANCHORS_SENT, BLOCK_ANCHORS, BLOCK_ROWS = 50_000, 256, 8192
#: Components that are summed in single precision at a time.
SUMMED = 1024
#: Scores must stay below this, so that neither hundredths of them nor sums of remainders overflow.
LARGEST_SCORE = 2**51

_NONE = np.iinfo(np.int64).min


def primes_for(width: int, largest: int) -> list[int]:
    """Primes that keep sums of ``width`` products of remainders below 2**24 and tell scores up to ``largest`` apart."""
    found: list[int] = []
    candidate = min(1021, 2 * isqrt((2**24 - 1) // max(1, min(width, SUMMED))) + 1)
    while prod(found) <= 2 * largest + 1:
        if all(candidate % q for q in range(2, isqrt(candidate) + 1)):
            found.append(candidate)
        candidate -= 1
    return found


def remainders(vectors: np.ndarray, primes: list[int]) -> list[np.ndarray]:
    """Integer vectors modulo each prime, as the remainders nearest to zero."""
    return [((vectors + p // 2) % p - p // 2).astype(np.float32) for p in primes]


def inner_products(a: list[np.ndarray], b: list[np.ndarray], primes: list[int]) -> np.ndarray:
    """Exact inner products of all rows of ``a`` with all of ``b``, given as remainders."""
    total, scale = np.zeros((len(a[0]), len(b[0])), np.int64), 1
    for x, y, p in zip(a, b, primes, strict=True):
        left = -total
        for i in range(0, x.shape[1], SUMMED):
            left += (x[:, i:i + SUMMED] @ y[:, i:i + SUMMED].T).astype(np.int64)
        total += scale * (left % p * pow(scale, -1, p) % p)
        scale *= p
    total[total > scale // 2] -= scale
    return total


def _matrix(column: pa.Array, width: int, scale: int) -> np.ndarray:
    """Vectors as integer rows; shorter ones are filled up with zeros."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    found = np.zeros((len(column), width), np.int64)
    found[np.arange(width) < lengths[:, None]] = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    return found


def _best(group: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Rows with the ``k`` highest scores of each group, ties to smaller ids, in that order."""
    order = np.lexsort((ids, -score, group))
    ordered = group[order]
    return order[np.arange(len(order)) - np.searchsorted(ordered, ordered) < k]


class _Leaders:
    """The best rows so far of each of some windows, all passed in blocks."""

    def __init__(self, windows: int, k: int):
        self.k, self.least = k, np.full(windows, _NONE)
        self.rows = tuple(np.zeros(0, np.int64) for _ in range(3))

    def add(self, window: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        near = score >= self.least[window]
        if not near.any():
            return
        rows = [np.concatenate((old, new[near])) for old, new in zip(self.rows, (window, score, ids), strict=True)]
        best = _best(*rows, self.k)
        self.rows = tuple(r[best] for r in rows)
        last = np.flatnonzero(np.diff(self.rows[0], append=-1))
        full = last[last - np.searchsorted(self.rows[0], self.rows[0][last]) == self.k - 1]
        self.least[self.rows[0][full]] = self.rows[1][full]


def _batches(batches, width: int, scale: int, primes: list[int]):
    """Ids, labels and remainders of a task's rows, in blocks."""
    for batch in batches:
        for i in range(0, len(batch), BLOCK_ROWS):
            part = batch.slice(i, BLOCK_ROWS)
            yield part.column(0).to_numpy(), part.column(1).to_numpy(), remainders(_matrix(part.column(2), width, scale), primes)


def _usable(vectors: DataFrame) -> DataFrame:
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & ~F.coalesce(bad, F.lit(True)))


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5,
                   window: tuple[int, int] = (80, 100), scale: int = 256) -> DataFrame:
    """The hardest negatives for each anchor and each of its nearest positives.

    ``vectors`` has ``vec_id``, ``label`` (an integer) and ``embedding``;
    ``anchors`` selects rows. Scores are inner products of the vectors times
    ``scale``, rounded down. Higher scores come first, ties go to the smaller
    ``vec_id``. An anchor's positives are its first ``positives`` other rows of
    the same label; a negative has another label and a score within ``window``,
    in hundredths of the positive's. Returns ``anchor_id``, ``positive_id``,
    ``rank`` from 1, ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows without id, label or vector, or with a null or non-finite component,
    take no part. Shorter vectors count as filled up with zeros. Repeated rows
    count each, but rows with an anchor's id are never its positives or
    negatives. Other columns are not looked at. Scores of ``LARGEST_SCORE``
    or more raise an error.
    """
    spark = vectors.sparkSession
    rows = _usable(vectors).select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
                                   F.col("embedding").cast("array<double>").alias("vector"), anchors.alias("anchor"))
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + F.pow(F.floor(x * scale).cast("double"), 2))
    width, largest, n = rows.agg(F.max(F.size("vector")), F.max(length), F.count_if("anchor")).first()
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not n:
        return spark.createDataFrame([], schema)
    if largest >= LARGEST_SCORE:
        raise ValueError(f"components are too large: scores might reach {LARGEST_SCORE}")
    primes = primes_for(width, int(largest * 1.001) + 1)
    groups = -(-n // ANCHORS_SENT)
    asked = rows.filter("anchor").withColumn("group", F.pmod(F.xxhash64("id"), F.lit(groups)))
    low, high = window
    candidates = rows.select("id", "label", "vector")

    def of_group(group: int) -> DataFrame:
        own = asked.filter(F.col("group") == group).select("id", "label", "vector").orderBy("label", "id").toArrow().combine_chunks()
        ids, labels = own["id"].to_numpy(), own["label"].to_numpy()
        vector = own["vector"].combine_chunks()
        vector = pa.concat_arrays(vector.chunks) if isinstance(vector, pa.ChunkedArray) else vector
        sent = spark.sparkContext.broadcast((ids, labels, _matrix(vector, width, scale)))

        def nearest_alike(batches):
            ids, labels, matrix = sent.value
            leaders = _Leaders(len(ids), positives)
            for other, other_labels, parts in _batches(batches, width, scale, primes):
                for label in np.intersect1d(labels, other_labels):
                    alike = np.flatnonzero(other_labels == label)
                    a, b = np.searchsorted(labels, label), np.searchsorted(labels, label, side="right")
                    for i in range(a, b, BLOCK_ANCHORS):
                        some = slice(i, min(i + BLOCK_ANCHORS, b))
                        score = inner_products(remainders(matrix[some], primes), [p[alike] for p in parts], primes)
                        score[ids[some, None] == other[alike]] = _NONE
                        least = leaders.least[some]
                        if len(alike) > positives:
                            least = np.maximum(least, np.partition(score, -positives, axis=1)[:, -positives])
                        x, y = np.nonzero((score >= least[:, None]) & (score != _NONE))
                        leaders.add(x + i, score[x, y], other[alike[y]])
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in leaders.rows], ["anchor", "score", "id"])

        order = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
        found = (candidates.mapInArrow(nearest_alike, "anchor long, score long, id long")
                 .withColumn("place", F.row_number().over(order)).filter(F.col("place") <= positives).toPandas())
        top = np.full((len(ids), positives), _NONE)
        top[found.anchor, found.place - 1] = found.score
        top_ids = np.zeros_like(top)
        top_ids[found.anchor, found.place - 1] = found.id
        bounds = spark.sparkContext.broadcast(top)

        def in_window(batches):
            ids, labels, matrix = sent.value
            top = bounds.value
            none, known = top < 0, np.maximum(top, 0)  # a negative score has no window
            floor = np.where(none, np.iinfo(np.int64).max, -(-known * low // 100))
            ceiling = np.where(none, _NONE, known * high // 100)
            leaders = _Leaders(top.size, negatives)
            for other, other_labels, parts in _batches(batches, width, scale, primes):
                for i in range(0, len(ids), BLOCK_ANCHORS):
                    some = slice(i, i + BLOCK_ANCHORS)
                    score = inner_products(remainders(matrix[some], primes), parts, primes)
                    least = np.maximum(floor[some], leaders.least.reshape(top.shape)[some])
                    x, y = np.nonzero((score >= least.min(axis=1)[:, None]) & (score <= ceiling[some].max(axis=1)[:, None])
                                      & (labels[some, None] != other_labels) & (ids[some, None] != other))
                    value, other_ids = score[x, y], other[y]
                    for j in range(top.shape[1]):
                        inside = (value >= least[x, j]) & (value <= ceiling[some][x, j])
                        leaders.add((x[inside] + i) * top.shape[1] + j, value[inside], other_ids[inside])
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in leaders.rows], ["pair", "negative_score", "negative_id"])

        known = np.flatnonzero(top.ravel() >= 0)
        pairs = spark.createDataFrame(pa.table({"pair": known, "anchor_id": ids[known // positives], "positive_id": top_ids.ravel()[known],
                                                "positive_score": top.ravel()[known]}), "pair long, anchor_id long, positive_id long, positive_score long")
        order = Window.partitionBy("pair").orderBy(F.desc("negative_score"), "negative_id")
        best = (candidates.mapInArrow(in_window, "pair long, negative_score long, negative_id long")
                .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= negatives))
        return reliable_checkpoint(best.join(pairs, "pair").select(*(c.split()[0] for c in schema.split(", "))))

    result = of_group(0)
    for group in range(1, groups):
        result = result.union(of_group(group))
    return result
