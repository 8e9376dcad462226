"""Many hashes of documents in one row, so that a shuffle moves little more than the hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: A bucket's documents, how many hashes each has, and the hashes of all of them in a row.
PACKED = "bucket int, docs binary, counts binary, hashes binary"


def packed(bucket: np.ndarray, doc: np.ndarray, hashed: np.ndarray) -> pa.RecordBatch:
    """One row for each bucket; the input is sorted by bucket, then document."""
    rows = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]][:len(bucket)])
    runs = np.flatnonzero(np.r_[True, (bucket[1:] != bucket[:-1]) | (doc[1:] != doc[:-1])][:len(bucket)])
    counts = np.diff(np.r_[runs, len(doc)]).astype(np.int32)
    run_ends = np.searchsorted(runs, np.r_[rows[1:], len(doc)][:len(rows)]).tolist()
    ends = np.r_[rows[1:], len(doc)][:len(rows)].tolist()
    docs, out, a, b = doc[runs], ([], [], []), 0, 0
    for run_end, end in zip(run_ends, ends, strict=True):
        out[0].append(docs[a:run_end].tobytes())
        out[1].append(counts[a:run_end].tobytes())
        out[2].append(hashed[b:end].tobytes())
        a, b = run_end, end
    return pa.RecordBatch.from_arrays(
        [pa.array(bucket[rows], pa.int32()), *(pa.array(x, pa.binary()) for x in out)], ["bucket", "docs", "counts", "hashes"])


def flat(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """All values packed in a binary column."""
    parts = []
    for chunk in column.chunks:
        _, at, data = chunk.buffers()
        at = np.frombuffer(at, np.int32)[chunk.offset:chunk.offset + len(chunk) + 1]
        parts.append(np.frombuffer(data, np.uint8)[at[0]:at[-1]].view(kind) if at[-1] > at[0] else np.zeros(0, kind))
    return parts[0] if len(parts) == 1 else np.concatenate(parts)
