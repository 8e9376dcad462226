"""Remove passages of text that already stand in another document.

Every run of ``window`` consecutive words gets a Rabin-Karp hash. Spark deals
the hashes out into buckets, where each one's smallest document is found; in
all other documents the window is a repeat, and overlapping repeats merge into
the longest possible intervals to remove.

There are as many windows as words, so they travel packed: one row holds all
hashes that a group of texts has for a bucket. A window that a group holds
several times is sent once, and the rest are decided on the spot. So a passage
that stands in a third of all documents adds at most one hash a group to its
bucket, and buckets stay of bounded size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ngramstats.llm.hashing import mix, text_blocks, windows
from ngramstats.llm.packing import PACKED, flat, packed

#: A bucket gets the windows of about this many bytes of text.
BUCKET_BYTES = 48 << 20
#: Windows are packed in groups of about this many.
PACK_WINDOWS = 2 << 20

def _first_seen(doc: np.ndarray, *hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of equal hashes: the places of one entry of the smallest document, and of one entry for each other document."""
    order = np.lexsort((doc, *hashes))
    doc = doc[order]
    new = np.r_[True, np.any([h[order][1:] != h[order][:-1] for h in hashes], axis=0)][:len(order)]
    first = np.flatnonzero(new)
    smallest = np.repeat(doc[first], np.diff(np.r_[first, len(order)]))
    another = np.r_[True, doc[1:] != doc[:-1]][:len(order)] & (doc > smallest)
    return order[first], order[another]


def repeated_windows(documents: DataFrame, window: int = 13) -> DataFrame:
    """``doc_id`` and ``hashes``: packed hashes of its windows that also stand in a document with a smaller id."""
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = np.uint64(size // BUCKET_BYTES + 1)

    def grouped(batches):
        """Document, hash and bucket of all windows, some blocks of text at a time."""
        found, size = [], 0
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for block in text_blocks(batch.column(1)):
                within = block.word_docs()
                starts = np.flatnonzero(within[window - 1:] == within[:len(within) - window + 1])
                if len(starts):
                    a, b = (windows(block.word_hashes(i), window, i)[starts] for i in (0, 1))
                    found.append((ids[block.first + within[starts]], a, (((b >> np.uint64(32)) * buckets) >> np.uint64(32)).astype(np.int32)))
                    size += len(starts)
                if size >= PACK_WINDOWS:
                    yield tuple(np.concatenate(x) for x in zip(*found, strict=True))
                    found, size = [], 0
        if found:
            yield tuple(np.concatenate(x) for x in zip(*found, strict=True))

    def pack(batches):
        for doc, hashed, bucket in grouped(batches):
            ask, repeats = _first_seen(doc, hashed, bucket)
            ask = ask[np.lexsort((doc[ask], bucket[ask]))]
            yield packed(bucket[ask], doc[ask], hashed[ask])
            if len(repeats):  # decided here; a negative bucket, about one for each group, lets them pass
                repeats = repeats[np.argsort(doc[repeats], kind="stable")]
                own = -1 - int(mix(hashed[:1])[0] >> np.uint64(33))
                yield packed(np.full(len(repeats), own, np.int32), doc[repeats], hashed[repeats])

    def owners(table):
        docs, counts, hashes = (flat(table.column(c), t) for c, t in (("docs", np.int64), ("counts", np.int32), ("hashes", np.uint64)))
        run = np.repeat(np.arange(len(docs), dtype=np.int32), counts)
        if table.column("bucket")[0].as_py() >= 0:
            found = []
            for part in range(16):  # equal hashes lie in one part, and sorting parts takes less memory
                own = np.flatnonzero(hashes >> np.uint64(60) == part)
                found.append(own[_first_seen(docs[run[own]], hashes[own])[1]])
            found = np.concatenate(found)
            run, hashes = run[found], hashes[found]
        order = np.argsort(docs[run], kind="stable")
        doc, hashes = docs[run[order]], hashes[order]
        runs = np.flatnonzero(np.r_[True, doc[1:] != doc[:-1]][:len(doc)])
        ends = np.r_[runs[1:], len(doc)][:len(runs)]
        return pa.table({"doc_id": pa.array(doc[runs], pa.int64()),
                         "hashes": pa.array([hashes[a:b].tobytes() for a, b in zip(runs, ends, strict=True)], pa.binary())})

    return (documents.filter("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(pack, PACKED).groupBy("bucket").applyInArrow(owners, "doc_id long, hashes binary"))


def remove_repeated_passages(documents: DataFrame, window: int = 13) -> DataFrame:
    """Drop every word in a run of ``window`` words that also stands in a document with a smaller ``doc_id``.

    Returns, for each row, ``doc_id``, ``text`` (the words kept, joined by one
    blank), ``n_words`` of the input and ``removed``, the intervals taken out
    as (``start``, ``end``) word numbers from 0, end exclusive. Windows are
    judged on the input, not on what other removals leave. Texts that are null
    or shorter than a window lose nothing. Rows with one ``doc_id`` in common
    leave each other alone, and rows without a ``doc_id`` neither lose words
    nor cost others any. Other columns are not looked at.
    """
    repeats = repeated_windows(documents, window).groupBy("doc_id").agg(F.collect_list("hashes").alias("hashes"))

    def cut(batches):
        for batch in batches:
            repeated = batch.column(2)
            for block in text_blocks(batch.column(1)):
                n = len(block)
                hashes = None
                edges = np.zeros(len(block.start) + 1, dtype=np.int64)
                for i in range(n):
                    found = repeated[block.first + i]
                    if found.is_valid:
                        if hashes is None:
                            hashes = windows(block.word_hashes(), window)
                        a, b = block.words[i], block.words[i + 1]
                        known = np.frombuffer(b"".join(found.as_py()), np.uint64)
                        at = a + np.flatnonzero(np.isin(hashes[a:max(a, b - window + 1)], known))
                        edges[at] += 1
                        edges[at + window] -= 1
                gone = np.cumsum(edges[:-1]) > 0
                docs = block.word_docs()
                new_doc = np.r_[True, docs[1:] != docs[:-1]][:len(docs)]
                start = np.flatnonzero(gone & (new_doc | ~np.r_[False, gone[:-1]][:len(gone)]))
                stop = np.flatnonzero(gone & (np.r_[new_doc[1:], True] | ~np.r_[gone[1:], False]))[:len(start)] + 1
                first = block.words[docs[start]] if len(start) else start
                spans = pa.StructArray.from_arrays([pa.array(start - first, pa.int32()), pa.array(stop - first, pa.int32())], ["start", "end"])
                offsets = np.searchsorted(start, block.words).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, n), block.joined(~gone).cast(pa.string()), pa.array(block.word_counts(), pa.int64()),
                     pa.ListArray.from_arrays(pa.array(offsets), spans)], ["doc_id", "text", "n_words", "removed"])

    return (documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(repeats, "doc_id", "left")
            .mapInArrow(cut, "doc_id long, text string, n_words long, removed array<struct<start: int, end: int>>"))
