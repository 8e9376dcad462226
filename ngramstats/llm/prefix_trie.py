"""The prefixes that conversations share, as a trie over their turns.

A node stands for all conversations that begin with the same turns. Turns are
known by 128-bit digests, so texts never travel. Conversations are dealt out
by ranges of their digests, which puts those with a common beginning side by
side; each range, a shard, is sorted and cut into nodes with numpy.

Every value of a node is a sum, minimum or count over its conversations, once
it is known where a new node begins. That takes only the number of turns that
each conversation shares with the one before it, across shards too. So the few
nodes that reach over the edge of a shard are simply added up afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ngramstats.llm.small_joins import join_small
from ngramstats.session import reliable_checkpoint

#: Turns in a shard, roughly, and columns of its matrix that are sorted at once.
SHARD_TURNS, COLUMNS = 500_000, 8
#: Rows that a task passes on at once.
ROWS_OUT = 50_000

_COUNTS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_PIECES = pa.schema([("depth", pa.int64()), ("conv_id", pa.int64()), ("parent_conv_id", pa.int64()), *((c, pa.int64()) for c in _COUNTS),
                     ("ends_sha256", pa.string()), ("node", pa.binary()), ("parent", pa.binary()), ("shard", pa.int64()), ("ends", pa.binary())])
_PIECE_COLUMNS = ("depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
                  "ends_sha256 string, node binary, parent binary, shard long, ends binary")
_NO_ENDS = hashlib.sha256().hexdigest()


def ordered_turns(turns: DataFrame) -> DataFrame:
    """One row for each ``conv_id`` with its ``turns``, structs of ``role`` and ``text``, in the order of ``turn``.

    A null turn number comes first, and equal ones are ordered by role and
    text. Null roles and texts become empty; repeated rows stay. Rows without
    a conversation are left out.
    """
    text = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    found = turns.filter(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", *text))).alias("turns"))
    return found.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def _shared(a: bytes | None, b: bytes | None) -> int:
    """Number of turns that two paths have in common at their start; -1 if one is missing."""
    if a is None or b is None:
        return -1
    n = min(len(a), len(b)) // 16
    same = (np.frombuffer(a, "V16", n) == np.frombuffer(b, "V16", n)) if n else np.zeros(0, bool)
    return n if same.all() else int(np.argmin(same))


def _neighbours(paths: DataFrame) -> dict[int, tuple[int, int]]:
    """For each shard, how many turns its first and last path share with the shard before and after it: two numbers a shard."""
    def edges(batches):
        shard, first, last = None, None, None
        for batch in batches:
            if len(batch):
                found = pc.min_max(batch.column(1)).as_py()
                shard = batch.column(0)[0].as_py()
                first = found["min"] if first is None else min(first, found["min"])
                last = found["max"] if last is None else max(last, found["max"])
        if shard is not None:
            yield pa.RecordBatch.from_arrays([pa.array([shard], pa.int32()), pa.array([first], pa.binary()), pa.array([last], pa.binary())], ["shard", "first", "last"])

    def compared(batches):
        for batch in batches:
            rows = batch.to_pylist()
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([_shared(r["before"], r["first"]) for r in rows], pa.int64()),
                pa.array([_shared(r["last"], r["after"]) for r in rows], pa.int64())], ["shard", "before", "after"])

    order = Window.orderBy("shard")  # a row a shard, so one task is enough
    found = paths.select("shard", "path").mapInArrow(edges, "shard int, first binary, last binary")
    found = found.select("shard", "first", "last", F.lag("last").over(order).alias("before"), F.lead("first").over(order).alias("after"))
    return {r.shard: (r.before, r.after) for r in found.mapInArrow(compared, "shard int, before long, after long").collect()}


def _sorted(path: np.ndarray, first: np.ndarray, length: np.ndarray, conv: np.ndarray, before: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of a shard's conversations by turns, then id, and the number of turns shared with the one before.

    Turns are ``path[first]`` to ``path[first + length]``, two 64-bit halves
    each. Some columns at a time are laid out as a matrix of the conversations
    that reach so far, so one long conversation does not widen all others.
    """
    order, group, shared = np.lexsort((conv, length > 0)), np.zeros(len(conv), np.int64), np.zeros(len(conv), np.int64)
    start = 0
    live = np.flatnonzero(length[order] > 0)
    while len(live):
        own = order[live]
        column = np.arange(start, start + COLUMNS)
        filled = column < length[own, None]
        matrix = np.zeros((len(own), COLUMNS, 2), np.uint64)
        matrix[filled] = path[(first[own, None] + column)[filled]]
        keys = matrix.reshape(len(own), -1)
        by = np.lexsort((conv[own], np.minimum(length[own], start + COLUMNS + 1), *keys.T[::-1], group[live]))
        order[live], matrix, filled = own[by], matrix[by], filled[by]
        # A column starts a new node if it or any before it changes from one row to the next.
        changed = np.ones(filled.shape, bool)
        changed[1:] = (matrix[1:] != matrix[:-1]).any(axis=2) | (filled[1:] != filled[:-1])
        changed = np.logical_or.accumulate(changed, axis=1)
        same_so_far = np.r_[False, (group[live][1:] == group[live][:-1]) & (live[1:] == live[:-1] + 1)]
        shared[live] += np.where(same_so_far, (~changed & filled).sum(axis=1), 0)
        new = ~same_so_far | changed[:, -1]
        start += COLUMNS
        further = length[order[live]] > start
        group[live] = live[np.maximum.accumulate(np.where(new, np.arange(len(live)), 0))]
        live = live[further]
    shared[0] = before
    return order, shared


def _digests(path: bytes, depth: int) -> list[bytes]:
    """Digests of a path's beginnings of no turns, one turn, and so on up to ``depth`` turns."""
    running, found = hashlib.md5(), []
    for i in range(depth + 1):
        found.append(running.digest())
        running.update(path[16 * i:16 * i + 16])
    return found


@dataclass
class _Shard:
    """A shard's conversations in order, with ``shared`` turns and prefix sums of the characters of their turns."""

    number: int
    conv: np.ndarray
    length: np.ndarray
    shared: np.ndarray
    start: np.ndarray
    chars: np.ndarray
    after: int
    first_digests: list[bytes]
    last_digests: list[bytes]

    def nodes(self) -> Iterator[pa.RecordBatch]:
        """All nodes, depth by depth; those that reach over an edge are marked with a digest."""
        n = len(self.conv)
        leaf = np.r_[self.shared[1:], self.after] < self.length
        text = [b"%d" % c for c in self.conv.tolist()]
        parent_conv, parent_open = np.zeros(n, np.int64), np.zeros(n, np.int8)
        live, depth = np.arange(n), 0
        while len(live):
            begins = self.shared[live] < depth
            begins[0] = True
            at = np.flatnonzero(begins)
            counts = np.diff(np.r_[at, len(live)])
            rows = live[at]
            kept = self.shared[live] >= max(depth, 1)  # these turns stand in an earlier conversation too
            upto = self.start[live] + self.shared[live]
            saved = np.where(kept, self.chars[np.where(kept, upto, 0)] - self.chars[np.where(kept, self.start[live] + max(depth, 1) - 1, 0)], 0)
            child = (self.length[live] > depth) & (self.shared[live] <= depth)
            conv = np.minimum.reduceat(self.conv[live], at)
            ends = np.add.reduceat((self.length[live] == depth).astype(np.int64), at)
            over = np.zeros(len(at), np.int8)  # 1: over the first edge, 2: over the last one
            if live[-1] == n - 1 and self.after >= depth:
                over[-1] = 2
            if live[0] == 0 and self.shared[0] >= depth:
                over[0] = 1
            own = [b",".join(text[r:r + e]) if e else b"" for r, e in zip(rows.tolist(), ends.tolist(), strict=True)]
            digests = (None, self.first_digests, self.last_digests)
            above = parent_open[rows]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(len(at), depth)), pa.array(conv), pa.array(parent_conv[rows], mask=(above > 0) | (depth == 0)), pa.array(counts),
                *(pa.array(np.add.reduceat(x.astype(np.int64), at)) for x in (child, leaf[live], saved)),
                pa.array([None if o else hashlib.sha256(x).hexdigest() if x else _NO_ENDS for o, x in zip(over, own, strict=True)], pa.string()),
                pa.array([digests[o][depth] if o else None for o in over], pa.binary()),
                pa.array([digests[o][depth - 1] if o else None for o in above], pa.binary()),
                pa.array(np.full(len(at), self.number)), pa.array([x if o and x else None for o, x in zip(over, own, strict=True)], pa.binary())], schema=_PIECES)
            parent_conv[live], parent_open[live] = np.repeat(conv, counts), np.repeat(over, counts)
            depth += 1
            live = live[self.length[live] >= depth]


def _shard_nodes(batches, neighbours: dict[int, tuple[int, int]]) -> Iterator[pa.RecordBatch]:
    batches = [b for b in batches if len(b)]
    if not batches:
        return
    table = pa.Table.from_batches(batches).combine_chunks()
    number, conv = table["shard"][0].as_py(), table["conv_id"].to_numpy()
    before, after = neighbours[number]
    sizes = table["chars"].combine_chunks()
    length = sizes.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    path = np.frombuffer(b"".join(table["path"].to_pylist()), ">u8").reshape(-1, 2).astype(np.uint64)
    first = np.cumsum(length) - length
    chars = np.r_[0, np.cumsum(sizes.flatten().to_numpy(zero_copy_only=False), dtype=np.int64)]
    order, shared = _sorted(path, first, length, conv, before)
    paths = table["path"]
    shard = _Shard(number, conv[order], length[order], shared, first[order], chars, after,
                   _digests(paths[int(order[0])].as_py(), max(before, 0)), _digests(paths[int(order[-1])].as_py(), max(after, 0)))
    waiting, rows = [], 0
    for batch in shard.nodes():
        waiting.append(batch)
        rows += len(batch)
        if rows >= ROWS_OUT:
            yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()
            waiting, rows = [], 0
    yield from pa.Table.from_batches(waiting, _PIECES).combine_chunks().to_batches()


def _joined_ends(pieces: DataFrame) -> DataFrame:
    """The digest of each node's ends, read piece by piece in order."""
    def digest(batches):
        node, running = None, None
        for batch in batches:
            for own, piece in zip(batch.column(0), batch.column(1), strict=True):
                if own.as_py() != node:
                    if node is not None:
                        yield pa.RecordBatch.from_pylist([{"node": node, "ends_sha256": running.hexdigest()}])
                    node, running = own.as_py(), hashlib.sha256()
                else:
                    running.update(b",")
                running.update(piece.as_py())
        if node is not None:
            yield pa.RecordBatch.from_pylist([{"node": node, "ends_sha256": running.hexdigest()}])

    dealt = pieces.filter("ends is not null").repartition("node").sortWithinPartitions("node", "shard")
    return dealt.select("node", "ends").mapInArrow(digest, "node binary, ends_sha256 string")


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """All nodes of the trie over the turns of conversations.

    ``conversations`` has ``conv_id`` and ``turns``, an array of structs of
    ``role`` and ``text`` as ``ordered_turns`` makes it. A node is named by the
    smallest ``conv_id`` of its members, the conversations that begin with its
    turns, and their number, ``depth``. The root, with no turns, has all
    conversations, also those without turns. Each node has

    * ``parent_conv_id``, its parent's name (root: null);
    * ``n_convs``, its members, and ``n_children``;
    * ``n_leaves``, nodes without children in its subtree, itself included;
    * ``saved_tokens``, the characters of turns in its subtree that an earlier
      conversation has already, which a cache of the trie would not read again;
    * ``ends_sha256``, of the ids of members that end here, in order and joined
      by commas.

    Null turns, roles and texts count as empty. Repeated rows count as
    conversations of their own, rows without an id are left out, and other
    columns are not looked at. No conversations give no nodes. One
    conversation's digests, 20 bytes a turn, must fit a task.
    """
    own = F.coalesce("turns", F.array().cast("array<struct<role:string,text:string>>"))
    role, text = (lambda t, c=c: F.coalesce(t[c], F.lit("")) for c in ("role", "text"))
    digests = F.transform(own, lambda t: F.md5(F.concat_ws(":", F.length(role(t)).cast("string"), role(t), text(t))))
    paths = conversations.filter("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.unhex(F.array_join(digests, "")).alias("path"), F.transform(own, lambda t: F.length(text(t))).alias("chars"))
    paths = reliable_checkpoint(paths)
    turns = paths.agg(F.sum(F.size("chars"))).first()[0] or 0
    shards = paths.repartitionByRange(turns // SHARD_TURNS + 1, "path", "conv_id").withColumn("shard", F.spark_partition_id())
    shards = reliable_checkpoint(shards)
    neighbours = _neighbours(shards)
    pieces = reliable_checkpoint(shards.mapInArrow(lambda batches: _shard_nodes(batches, neighbours), _PIECE_COLUMNS))

    counted = ["conv_id", "depth", "parent_conv_id", *_COUNTS, "ends_sha256"]
    over = pieces.filter("node is not null")
    merged = over.groupBy("node", "depth").agg(F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in _COUNTS), F.first("parent").alias("parent"))
    merged = reliable_checkpoint(merged.join(_joined_ends(over), "node", "left").fillna(_NO_ENDS, "ends_sha256"))
    names = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    below = pieces.filter("node is null and parent is not null").drop("parent_conv_id").select("parent", *(c for c in counted if c != "parent_conv_id"))
    below = below.union(merged.select(*below.columns))
    return pieces.filter("node is null and parent is null").select(*counted).union(join_small(below, names, "parent", "left").select(*counted))
