"""Vectorized word splitting and hashing over Arrow string columns.

A whole batch of texts is handled as one byte array: word bounds come from a
lookup table, and the hash of any byte range from one running polynomial sum,
so no Python loop runs over documents or words. Words are runs of characters
other than blank, tab, line feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are hashed in blocks of about this many bytes (one text is never cut), which bounds memory.
BLOCK_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_LETTER = np.zeros(256, dtype=bool)
_LETTER[ord("a"):ord("z") + 1] = _LETTER[ord("A"):ord("Z") + 1] = True
_LETTER[0x80:] = True

# Odd multipliers of the polynomial hashes; two give independent 64-bit halves.
_BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
_STEPS = (0xA0761D6478BD642F, 0xE7037ED1A0B428DB)
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of ``base`` and of its inverse, modulo 2**64."""
    found = _POWERS.get(base)
    if found is None or len(found[0]) < n:
        size = max(n, BLOCK_BYTES)
        inverse = pow(base, -1, 1 << 64)
        both = []
        for b in (base, inverse):
            steps = np.full(size, b, dtype=np.uint64)
            steps[0] = 1
            both.append(np.multiply.accumulate(steps))
        found = (both[0], both[1])
        if size <= 2 * BLOCK_BYTES:
            _POWERS[base] = found
    return found


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class TextBlock:
    """Some consecutive texts as bytes, with their word bounds.

    ``first`` is the index of the first text, ``data`` the bytes of all texts,
    ``start`` and ``end`` each word's byte range, and ``words`` has, for text
    ``i``, its words' range ``words[i]:words[i + 1]``.
    """

    def __init__(self, first: int, data: np.ndarray, offsets: np.ndarray, lower: bool, letters: bool):
        self.first = first
        self.offsets = offsets.astype(np.int64) - int(offsets[0])
        self.data = _LOWER[data] if lower else data
        inside = _LETTER[data] if letters else ~_SPACE[data]
        joined = np.zeros(len(data) + 1, dtype=bool)  # byte i continues the word of byte i - 1
        joined[1:-1] = inside[1:] & inside[:-1]
        joined[self.offsets] = False
        self.start = np.flatnonzero(inside & ~joined[:-1])
        self.end = np.flatnonzero(inside & ~joined[1:]) + 1
        self.words = np.searchsorted(self.start, self.offsets)
        self._sums: dict[int, np.ndarray] = {}

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def word_counts(self) -> np.ndarray:
        return np.diff(self.words)

    def word_hashes(self, which: int = 0, ends: np.ndarray | None = None) -> np.ndarray:
        """One 64-bit hash for each word, of its bytes up to ``ends`` if given.

        ``which`` picks one of two independent hashes.
        """
        if not len(self.start):
            return np.zeros(0, dtype=np.uint64)
        up, down = _powers(_BASES[which], len(self.data))
        if which not in self._sums:
            self._sums[which] = np.zeros(len(self.data) + 1, dtype=np.uint64)
            np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * up[:len(self.data)], out=self._sums[which][1:])
        sums = self._sums[which]
        return mix((sums[self.end if ends is None else ends] - sums[self.start]) * down[self.start])

    def word_docs(self) -> np.ndarray:
        """Each word's text, as an index within the block."""
        return np.repeat(np.arange(len(self)), self.word_counts())

    def joined(self, keep: np.ndarray) -> pa.Array:
        """Each text's words that ``keep`` marks, joined by one blank."""
        kept = np.flatnonzero(keep)
        docs = self.word_docs()[kept]
        last = np.r_[docs[1:] != docs[:-1], True][:len(kept)]
        edges = np.zeros(len(self.data) + 2, dtype=np.int8)
        edges[self.start[kept]] += 1
        edges[self.end[kept] + ~last] -= 1  # with the white space that follows, unless the text ends here
        data = self.data.copy()
        data[self.end[kept[~last]]] = 0x20
        chosen = np.cumsum(edges[:-2], dtype=np.int8).astype(bool)
        offsets = np.r_[0, np.cumsum(chosen, dtype=np.int64)][self.offsets]
        return pa.LargeStringArray.from_buffers(len(self), pa.py_buffer(offsets), pa.py_buffer(data[chosen]))


def windows(hashes: np.ndarray, size: int, which: int = 0) -> np.ndarray:
    """Rabin-Karp hashes of every run of ``size`` consecutive word hashes."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = hashes[:n].copy()
    for i in range(1, size):
        total *= np.uint64(_STEPS[which])
        total += hashes[i:i + n]
    return mix(total)


def text_blocks(column: pa.Array, lower: bool = False, letters: bool = False) -> Iterator[TextBlock]:
    """Cut a string column (null: empty text) into blocks of whole texts.

    ``lower`` folds A-Z first; ``letters`` takes runs of ASCII letters and
    non-ASCII bytes as words instead of runs of non-blank characters.
    """
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, at, data = column.buffers()
    offsets = np.frombuffer(at, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    i = 0
    while i < len(column):
        j = int(np.searchsorted(offsets, offsets[i] + BLOCK_BYTES, side="right")) - 1
        j = min(max(j, i + 1), len(column))
        yield TextBlock(i, data[offsets[i]:offsets[j]], offsets[i:j + 1], lower, letters)
        i = j
