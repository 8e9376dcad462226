"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Size-aware heavy-light join. Two sets of sizes a and b are similar enough when
they share at least ``overlap(a, b)`` shingles. For small sets every subset of
that fixed size is enumerated, and sets that meet in a subset are candidates.
Large sets would have too many subsets; they go to inverted lists instead. A
list stands for the exact content of one slice of the hash range, and the
range is cut into more slices than two similar sets can differ in, so such sets
meet in at least one list. This holds without the slices of fewest shingles too,
which unlike sets share most often. The size at which lists get cheaper than subsets is
the boundary between the two.

Lists can be long: thousands of near copies of one text share most of theirs. So no
list is expanded into pairs. Each list's smallest document is its hub, and a
document joins the groups of its lists' hubs. Within a group, documents are
compared by small sketches of their sets, which tell a lower bound of the
difference, and only a tree of likely links is kept, at most one for each
document. Those are verified on the full sets. This is done first with one
group for each document, which connects most copies, then with the groups
whose documents are not all connected yet. A last look at what is left of these
brings up all likely links between different components, so none is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb, exp

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ngramstats.llm.components import connected_components
from ngramstats.llm.hashing import mix, text_blocks, windows
from ngramstats.llm.names import unused_name
from ngramstats.llm.packing import PACKED, flat, packed
from ngramstats.session import reliable_checkpoint, scratch_path

#: Lists for sets of sizes s to GROWTH * s are cut alike.
GROWTH = 1.5
#: Bits of a small set's sketch; larger sets have longer ones.
SKETCH_BITS = 2048
#: A bucket gets the lists of about this many bytes of text.
BUCKET_BYTES = 8 << 20
#: List entries are packed in groups of about this many.
PACK_KEYS = 1 << 20
#: Larger groups are compared in pairs of blocks of about this many documents.
BLOCK_ROWS = 16_384
#: Links of one document are verified in this many separate groups, so that one with very many is shared out.
HUB_GROUPS = 32
#: Tables of up to so many links are sent to every task, so that the texts and sets they belong to stay where they are.
SENT_LINKS = 500_000


class Similarity:
    """Jaccard similarity of at least ``percent`` / 100, and what follows from it for set sizes."""

    def __init__(self, percent: int):
        if not 50 <= percent <= 100:
            raise ValueError("percent must lie between 50 and 100")
        self.percent = percent
        self.boundary = self._boundary()
        self._classes: dict[int, list[tuple[int, int, int]]] = {}

    def overlap(self, a: int, b: int) -> int:
        """Fewest common elements of similar sets of sizes a and b."""
        return -(-self.percent * (a + b) // (100 + self.percent))

    def largest_partner(self, n: int) -> int:
        return 100 * n // self.percent

    def sketch_limit(self, sizes: np.ndarray, bits: int) -> np.ndarray:
        """Most bits in which the sketches of similar sets differ, for the sum of their sizes and the sketches' length.

        It is the number of elements they differ in, or seven standard
        deviations more than so many elements set, if that is less.
        """
        differ = sizes * (100 - self.percent) // (100 + self.percent)
        likely = bits / 2 * -np.expm1(-2 * differ / bits)
        return np.minimum(differ, likely + 7 * np.sqrt(bits / 4 * -np.expm1(-4 * differ / bits)))

    def size_pairs(self, n: int) -> list[tuple[int, int]]:
        least = -(-self.percent * n // 100)
        return [(min(n, m), max(n, m)) for m in range(least, self.largest_partner(n) + 1)]

    def slices(self, top: int) -> tuple[int, int]:
        """For sets of up to ``top`` elements: the slices of the hash range, and how many of them no set needs."""
        differ = 2 * top * (100 - self.percent) // (100 + self.percent)
        spare = 2 + int(2 * differ * exp(-top / GROWTH / (differ + 1)))  # seldom are more of them empty
        return differ + 1 + spare, spare

    def _boundary(self) -> int:
        """Largest size for which enumerating subsets makes no more keys than lists."""
        n = 1
        while n < 64 and sum(comb(n, self.overlap(*p)) for p in self.size_pairs(n)) <= 4 * self.slices(int(GROWTH * n))[0]:
            n += 1
        return n - 1

    def size_classes(self, n: int) -> list[tuple[int, int, int]]:
        """(class, slices, differ) of the lists that a set of size n goes to.

        It differs from a similar set of the class in ``differ`` slices at most.
        """
        if n in self._classes:
            return self._classes[n]
        found, low, number = self._classes.setdefault(n, []), self.boundary + 1, 0
        while low <= self.largest_partner(n):
            top = max(low, int(low * GROWTH))
            if top >= n:
                differ = (n + min(top, self.largest_partner(n))) * (100 - self.percent) // (100 + self.percent)
                found.append((number, self.slices(top)[0], differ))
            low, number = top + 1, number + 1
        return found


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, A-Z lower-cased.

    A text with fewer words than a shingle has its whole word sequence as its
    only shingle; one without words has none.
    """
    for block in text_blocks(column, lower=True):
        hashes = block.word_hashes()
        runs = windows(hashes, words)
        for a, b in zip(block.words[:-1].tolist(), block.words[1:].tolist(), strict=True):
            if b - a >= words:
                yield np.unique(runs[a:b - words + 1])
            else:  # the length tells it from sequences of other lengths
                yield windows(hashes[a:b], b - a) + np.uint64(b - a) if b > a else hashes[:0]


def pack_shingles(shingles: np.ndarray) -> bytes:
    """The upper 48 bits of each hash, still in order; enough to tell apart what two texts hold."""
    return (shingles >> np.uint64(16)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def unpack_shingles(packed_shingles: pa.Buffer) -> np.ndarray:
    raw = np.frombuffer(packed_shingles, np.uint8).reshape(-1, 6)
    whole = np.zeros((len(raw), 8), np.uint8)
    whole[:, :6] = raw
    return whole.view("<u8").ravel()


def list_keys(shingles: np.ndarray, similar: Similarity) -> np.ndarray:
    """Keys such that any two similar sets have one in common."""
    n = len(shingles)
    if not n:
        return shingles
    keys, mixed = [], mix(shingles)
    if n <= similar.boundary:
        whole = mixed.sum()
        for a, b in similar.size_pairs(n):
            if b <= similar.boundary:
                left_out = list(combinations(range(n), n - similar.overlap(a, b)))
                sums = mixed[np.array(left_out, dtype=np.int64)].sum(axis=1) if left_out[0] else np.zeros(1, np.uint64)
                keys.append(mix((whole - sums) ^ np.uint64(a * 1009 + b)))
    for number, slices, differ in similar.size_classes(n):
        place = (((shingles >> np.uint64(32)) * np.uint64(slices)) >> np.uint64(32)).astype(np.int64)
        first = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
        content = np.zeros(slices, np.uint64)
        content[place[first]] = np.add.reduceat(mixed, first)
        key = mix(content ^ mix(np.arange(slices, dtype=np.uint64) + np.uint64((number + 1) << 32)))
        # The first slice that two similar sets share, in an order by content, has at most ``differ`` others before it in each.
        keys.append(key[np.lexsort((key, -np.bincount(place, minlength=slices)))[:differ + 1]])
    return np.concatenate(keys)


def set_sizes(documents: DataFrame, words: int) -> DataFrame:
    """``doc_id`` and ``n_shingles``, the size of each document's shingle set."""
    def sizes(batches):
        for batch in batches:
            n = [len(s) for s in shingle_sets(batch.column(1), words)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64())], ["doc_id", "n_shingles"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        sizes, "doc_id long, n_shingles long")


def _hub_groups(documents: DataFrame, words: int, similar: Similarity) -> DataFrame:
    """``hub`` and ``doc``: every document with the smallest ones of its lists, which are in their own groups too.

    Where ``same`` is true, the two have equal sets. Such copies are told
    apart before the shuffle, and only one of them goes to the lists.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = np.uint64(size // BUCKET_BYTES + 1)

    def pack(batches):
        seen, docs, keys, copies, held = {}, [], [], [], 0

        def rows():
            key, doc = np.concatenate(keys), np.repeat(np.array(docs, np.int64), [len(k) for k in keys])
            bucket = (((key >> np.uint64(32)) * buckets) >> np.uint64(32)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            yield packed(bucket[order], doc[order], key[order])
            if copies:  # a negative bucket, about one for each pack, lets them pass
                pairs = np.array(copies, np.int64)
                pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
                own = -1 - int(key[0] >> np.uint64(33))
                yield packed(np.full(len(pairs), own, np.int32), pairs[:, 0], pairs[:, 1].astype(np.uint64))

        for batch in batches:
            for doc, s in zip(batch.column(0).to_pylist(), shingle_sets(batch.column(1), words), strict=True):
                if not len(s):
                    continue
                content = len(s), int(mix(s).sum()), int(mix(s ^ np.uint64(0x5555555555555555)).sum())
                first = seen.setdefault(content, doc)
                if first != doc:
                    copies.append((first, doc))
                    continue
                docs.append(doc)
                keys.append(list_keys(s, similar))
                held += len(keys[-1])
                if held >= PACK_KEYS:
                    yield from rows()
                    seen, docs, keys, copies, held = {}, [], [], [], 0
        if docs:
            yield from rows()

    def meet(table):
        docs, counts, keys = (flat(table.column(c), t) for c, t in (("docs", np.int64), ("counts", np.int32), ("hashes", np.uint64)))
        doc, same = np.repeat(docs, counts), table.column("bucket")[0].as_py() < 0
        if same:
            hub, doc = doc, keys.astype(np.int64)
        else:
            order = np.lexsort((doc, keys))
            doc, keys = doc[order], keys[order]
            first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
            length = np.diff(np.r_[first, len(keys)])
            shared = np.repeat(length > 1, length)
            hub, doc = np.repeat(doc[first], length)[shared], doc[shared]
            order = np.lexsort((doc, hub))
            hub, doc = hub[order], doc[order]
            new = np.r_[True, (hub[1:] != hub[:-1]) | (doc[1:] != doc[:-1])][:len(hub)]
            hub, doc = hub[new], doc[new]
        return pa.table({"hub": hub, "doc": doc, "same": pa.array(np.full(len(hub), same))})

    return (documents.mapInArrow(pack, PACKED).groupBy("bucket").applyInArrow(meet, "hub long, doc long, same boolean")
            .distinct())


def _stored(links: DataFrame) -> DataFrame:
    """``links``, written and read again, and sent to the tasks of a join up to ``SENT_LINKS`` rows."""
    path = scratch_path(links.sparkSession, "links")
    links.write.parquet(path)
    links = links.sparkSession.read.schema(links.schema).parquet(path)
    return F.broadcast(links) if links.count() <= SENT_LINKS else links


def sketch_of(shingles: np.ndarray) -> bytes:
    """Bits that are each the parity of the elements that fall on it; at least half as many as there are elements."""
    bits = SKETCH_BITS
    while 2 * bits < len(shingles):
        bits *= 2
    return np.packbits(np.bincount((mix(shingles) % np.uint64(bits)).astype(np.int64), minlength=bits) & 1 > 0).tobytes()


class Sketches:
    """Sketches of several lengths. A longer one is folded to compare it with a shorter one, as the parities of places that become one add up."""

    def __init__(self, sketches: list[bytes]):
        self.length = np.array([len(x) // 8 for x in sketches])
        self.row, self.of_length = np.zeros(len(sketches), np.int64), {}
        for length in np.unique(self.length).tolist():
            own = np.flatnonzero(self.length == length)
            self.row[own] = np.arange(len(own))
            self.of_length[length] = np.frombuffer(b"".join(sketches[i] for i in own), np.uint64).reshape(len(own), length)
        self.short = np.zeros((len(sketches), SKETCH_BITS // 64), np.uint64)
        for length, rows in self.of_length.items():
            self.short[self.length == length] = self._folded(rows, SKETCH_BITS // 64)

    @staticmethod
    def _folded(rows: np.ndarray, length: int) -> np.ndarray:
        return rows if rows.shape[1] == length else np.bitwise_xor.reduce(rows.reshape(len(rows), -1, length), axis=1)

    def likely(self, i: int, others: np.ndarray, sizes: np.ndarray, similar: Similarity) -> np.ndarray:
        """Those of ``others`` whose sets may be similar to that of ``i``, in order."""
        small, large = np.minimum(sizes[others], sizes[i]), np.maximum(sizes[others], sizes[i])
        others = others[similar.percent * large <= 100 * small]
        apart = np.bitwise_count(self.short[others] ^ self.short[i]).sum(axis=1, dtype=np.int64)
        others = others[apart <= similar.sketch_limit(sizes[others] + sizes[i], SKETCH_BITS)]
        own, found = self.of_length[self.length[i]][self.row[i]][None], []
        if own.shape[1] == self.short.shape[1]:
            return others
        for length in np.unique(self.length[others]).tolist():
            some, both = others[self.length[others] == length], min(length, own.shape[1])
            apart = np.bitwise_count(self._folded(self.of_length[length][self.row[some]], both) ^ self._folded(own, both)).sum(axis=1, dtype=np.int64)
            found.append(some[apart <= similar.sketch_limit(sizes[some] + sizes[i], 64 * both)])
        return np.sort(np.concatenate(found)) if found else others


def _sketched(documents: DataFrame, words: int) -> DataFrame:
    """``doc``, the ``size`` of its set, all ``shingles`` packed, and their ``sketch``."""
    def sketch(batches):
        for batch in batches:
            sets = list(shingle_sets(batch.column(1), words))
            bits = [sketch_of(s) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array([pack_shingles(s) for s in sets], pa.binary()), pa.array(bits, pa.binary())],
                ["doc", "size", "shingles", "sketch"])

    return documents.mapInArrow(sketch, "doc long, size long, shingles binary, sketch binary")


def _with_components(groups: DataFrame, components: DataFrame) -> DataFrame:
    """The groups whose documents lie in several components, with each document's ``component``."""
    rows = groups.drop("component").join(components.withColumnRenamed("node", "doc"), "doc", "left").select(
        "hub", "doc", F.coalesce("component_id", "doc").alias("component"))
    rows = _stored(rows)
    mixed = rows.groupBy("hub").agg(F.min("component").alias("least"), F.max("component").alias("most")).filter("least < most").select("hub")
    return _stored(rows.join(mixed, "hub", "left_semi"))


def _likely_links(groups: DataFrame, sketches: DataFrame, similar: Similarity, spanning: bool = True) -> DataFrame:
    """``hub`` and ``doc`` of likely links between different components (``component``) within groups.

    With ``spanning`` only enough links to connect what is likely to be
    connected, else all.
    """
    blocks = groups.groupBy("hub").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("doc"), F.col("blocks")).cast("int")
    rows = groups.join(sketches.select("doc", "size", "sketch"), "doc")
    rows = rows.join(blocks, "hub").select("hub", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"), "doc", "size", "component", "sketch")
    rows = rows.select("hub", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"), "doc", "size", "component", "sketch")

    def links(start, end, docs, sizes, label, sketches):
        found, own = [], label[start:end]
        for i in range(start, end - 1):
            j = i + 1 + np.flatnonzero(label[i + 1:end] != label[i])
            if len(j):
                j = sketches.likely(i, j, sizes, similar)
            if spanning and len(j):
                joined, first = np.unique(label[j], return_index=True)
                j = j[first]
                own[np.isin(own, joined)] = label[i]
            found.append(np.stack([np.full(len(j), docs[i]), docs[j]]))
        return np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)

    def by_group(batches):
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            rest = table if rest is None else pa.concat_tables([rest, table])
            keys = np.stack([rest.column(i).to_numpy() for i in range(3)])
            edges = np.flatnonzero(np.r_[True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)]) if rest.num_rows else np.zeros(1, np.int64)
            if len(edges) > 1:
                yield from found_in(rest.slice(0, edges[-1]), edges)
                rest = rest.slice(edges[-1])
        if rest is not None and rest.num_rows:
            yield from found_in(rest, np.array([0, rest.num_rows]))

    def found_in(table, edges):
        docs, sizes, components = (table.column(i).to_numpy() for i in (3, 4, 5))
        sketches, label = Sketches(table.column(6).to_pylist()), components.copy()
        found = np.concatenate([links(a, b, docs, sizes, label, sketches) for a, b in zip(edges[:-1], edges[1:], strict=True)], axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1])], ["hub", "doc"])

    return (rows.repartition("hub", "a", "b").sortWithinPartitions("hub", "a", "b", "doc").mapInArrow(by_group, "hub long, doc long").distinct())


def _verified(pairs: DataFrame, sets: DataFrame, similar: Similarity) -> DataFrame:
    """The pairs of ``hub`` and ``doc`` that are similar.

    The hub's set comes first in each sorted group, then the others' sets
    stream past it one at a time.
    """
    sets = sets.select("doc", "shingles")
    group = F.pmod(F.xxhash64("doc"), F.lit(HUB_GROUPS)).cast("int").alias("part")
    pairs = _stored(pairs).select("hub", "doc", group)
    members = pairs.join(sets, "doc").select("hub", "part", "doc", "shingles")
    hubs = pairs.select("hub", "part").distinct().join(sets.withColumnRenamed("doc", "hub"), "hub").select(
        "hub", "part", F.lit(None).cast("long").alias("doc"), "shingles")
    percent = similar.percent

    def compare(batches):
        own = None
        for batch in batches:
            found = []
            for row, (doc, raw) in enumerate(zip(batch.column(2).to_pylist(), batch.column(3), strict=True)):
                shingles = unpack_shingles(raw.as_buffer())
                if doc is None:
                    own = shingles
                    continue
                both = int((own[np.minimum(np.searchsorted(own, shingles), len(own) - 1)] == shingles).sum())
                if 100 * both >= percent * (len(own) + len(shingles) - both):
                    found.append(row)
            found = pa.array(found, pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(found), batch.column(2).take(found)], ["hub", "doc"])

    return (members.union(hubs).repartition("hub", "part").sortWithinPartitions("hub", "part", F.col("doc").asc_nulls_first())
            .mapInArrow(compare, "hub long, doc long"))


def similar_links(documents: DataFrame, percent: int = 80, words: int = 5) -> DataFrame:
    """Links (``hub``, ``doc``) that connect all documents similar to one another.

    Documents whose shingle sets reach the similarity are connected in the
    result, directly or through others, and every link returned reaches it.
    """
    similar = Similarity(percent)
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).filter("doc_id is not null")
    met = _stored(_hub_groups(texts, words, similar))
    copies, groups = met.filter("same").select("hub", "doc"), met.filter("not same").select("hub", "doc")
    members = _stored(groups.select(F.col("doc").alias("doc_id")).distinct())
    sets = reliable_checkpoint(_sketched(texts.join(members, "doc_id", "left_semi"), words))
    first = groups.groupBy("doc").agg(F.min("hub").alias("hub")).select("hub", "doc").union(groups.filter("hub = doc")).distinct()
    first = _stored(first.withColumn("component", F.col("doc")))
    links = reliable_checkpoint(_verified(_likely_links(first, sets, similar), sets, similar))
    for spanning in (True, False):
        groups = _with_components(groups, connected_components(links))
        if groups.isEmpty():
            break
        links = links.union(reliable_checkpoint(_verified(_likely_links(groups, sets, similar, spanning), sets, similar)))
    return copies.union(links)


def similar_groups(documents: DataFrame, percent: int = 80, words: int = 5) -> DataFrame:
    """Group documents that similarity links connect: ``doc_id``, ``n_shingles``, ``component_id``.

    Every document gets a row. ``component_id`` is the smallest ``doc_id``
    that links reach, its own if there are none. Documents with a null or
    blank text have no shingles and stay alone; so do rows whose ``doc_id`` is
    null, whose component is null too. Rows that repeat a ``doc_id`` share its
    component. Other columns are not looked at.
    """
    groups = connected_components(similar_links(documents, percent, words)).withColumnRenamed("node", "doc_id")
    return set_sizes(documents, words).join(groups, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_each_group(documents: DataFrame, percent: int = 80, words: int = 5) -> DataFrame:
    """The documents, with all columns, without those that links connect to one with a smaller ``doc_id``.

    Rows that share a ``doc_id`` count as one document.
    """
    mark = unused_name(documents, "node")
    others = connected_components(similar_links(documents, percent, words)).select(F.col("node").alias(mark))
    return documents.join(others, documents["doc_id"].cast("long") == F.col(mark), "left_anti")
