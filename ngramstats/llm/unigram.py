"""Unigram tokenization with a SentencePiece vocabulary: counts, ids and back to text.

A text's tokens are the pieces with the best total score. Aho-Corasick finds
all vocabulary pieces in one pass, by end position, and dynamic programming
carries the best score to each position. Scores are kept in single precision
and, of equal ones, the longer last piece wins, as in the SentencePiece
library's unigram model, so results are the same.

No piece of such a vocabulary has a blank behind another character. All paths
therefore meet in front of each word, and a word's tokens can be reused
wherever the word stands again.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterator
from itertools import chain, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

BLANK = "▁"
#: Words whose tokens a task remembers; when there are more, it starts anew.
REMEMBERED_WORDS = 1_000_000
#: Texts are returned in groups of about this many characters.
GROUP_CHARS = 2 << 20
#: What an unknown character costs beyond the worst piece.
UNKNOWN_PENALTY = 10.0


def default_model() -> str:
    """The public vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class Vocabulary:
    """Pieces and scores of a SentencePiece model file, used as a unigram model.

    Characters that no piece has become one token for each of their UTF-8
    bytes, so the vocabulary must have pieces for all bytes.
    """

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        self.byte_ids = [i for i in ids if model.is_byte(i)]
        if len(self.byte_ids) != 256:
            raise ValueError("the vocabulary has no pieces for single bytes")
        self.pieces = [(model.id_to_piece(i), i, model.get_score(i)) for i in ids
                       if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        if any(re.search(f"[^{BLANK}]{BLANK}|[ \n]", piece) for piece, _, _ in self.pieces):
            raise ValueError("a piece of the vocabulary has a blank behind another character")
        self.longest = max(len(piece) for piece, _, _ in self.pieces)
        self.unknown_score = min(score for _, _, score in self.pieces) - UNKNOWN_PENALTY

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for piece, i, score in self.pieces:
            found.add_word(piece, (len(piece), score, i))
        found.make_automaton()
        return found

    def piece_bytes(self) -> dict[int, bytes]:
        """What each id stands for in a decoded text."""
        return {i: piece.replace(BLANK, " ").encode() for piece, i, _ in self.pieces} | {
            i: bytes([n]) for n, i in enumerate(self.byte_ids)}


#: A word with the blanks before it; a line feed; blanks that no word follows.
_WORDS = re.compile(r"\n| *[^ \n]+| +")


def _words(text: str | None) -> list[str]:
    """The text's words, behind the blank with which the tokenizer begins every text."""
    return _WORDS.findall(" " + text.replace(BLANK, " ")) if text else []


class _Remembered(dict):
    """Results by word, worked out when first asked for."""

    def __init__(self, work: Callable):
        super().__init__()
        self.work = work

    def __missing__(self, word: str):
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        found = self[word] = self.work(word.replace(" ", BLANK))
        return found


def word_counter(vocabulary: Vocabulary) -> Callable[[str], int]:
    """A function that counts a word's tokens without making them."""
    matches, unknown = vocabulary.automaton().iter, vocabulary.unknown_score

    def count(word: str) -> int:
        best, pieces = array("f", bytes(4 * len(word) + 4)), [0] * (len(word) + 1)
        single = array("f", [0.0])  # rounds what it is given
        done = 0  # positions up to here have their final score

        def close(upto: int, known: bool) -> None:
            """Where no piece covers a single character, its bytes compete too."""
            nonlocal done
            while done < upto:
                if not (known and done == upto - 1):
                    single[0] = best[done] + unknown
                    if not pieces[done + 1] or single[0] > best[done + 1]:
                        best[done + 1], pieces[done + 1] = single[0], pieces[done] + len(word[done].encode(errors="replace"))
                done += 1

        at, known = 0, False
        for end, (length, score, _) in matches(word):
            if end >= at:
                close(at, known)
                close(end, False)
                at, known = end + 1, False
            start = end + 1 - length
            single[0] = score + best[start]
            if not pieces[end + 1] or single[0] > best[end + 1]:
                best[end + 1], pieces[end + 1] = single[0], pieces[start] + 1
            known |= length == 1
        close(at, known)
        close(len(word), False)
        return pieces[-1]

    return count


class StreamingEncoder:
    """Encode a text piece by piece while holding only its undecided end.

    A piece that ends further on can start only within the last ``longest``
    characters. As soon as the best paths to all those positions run through
    one common boundary, the ids before it are final and leave the window.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.matches = vocabulary.automaton().iter
        self.longest, self.unknown, self.byte_ids = vocabulary.longest, vocabulary.unknown_score, vocabulary.byte_ids

    def _common(self, back: list[tuple[int, int]], base: int, end: int) -> int:
        """The last boundary on the best paths to every position from which a piece can still start."""
        open_paths = set(range(max(base, end - self.longest + 1), end + 1))
        while len(open_paths) > 1:
            last = max(open_paths)
            open_paths.discard(last)
            open_paths.add(back[last - base][0])
        return open_paths.pop()

    def _trace(self, back: list[tuple[int, int]], base: int, end: int, word: str) -> list[int]:
        ids: list[int] = []
        while end > base:
            start, i = back[end - base]
            ids.extend([i] if i >= 0 else [self.byte_ids[b] for b in reversed(word[start:end].encode(errors="replace"))])
            end = start
        ids.reverse()
        return ids

    def committed(self, word: str) -> Iterator[list[int]]:
        """Runs of final ids, in order. Blanks are written as U+2581."""
        base = 0
        scores, back = array("f", [0.0]), [(0, 0)]  # of the positions from base on
        rounded = array("f", [0.0])
        found = self.matches(word)
        nothing = (len(word), (0, 0.0, 0))
        end, (length, score, i) = next(found, nothing)
        for at in range(len(word)):
            best, come_from, single = None, (at, -1), False
            while end == at:
                start = at + 1 - length
                rounded[0] = score + scores[start - base]
                if best is None or rounded[0] > best:
                    best, come_from = rounded[0], (start, i)
                single |= length == 1
                end, (length, score, i) = next(found, nothing)
            if not single:
                rounded[0] = self.unknown + scores[at - base]
                if best is None or rounded[0] > best:
                    best, come_from = rounded[0], (at, -1)
            scores.append(best)
            back.append(come_from)
            if len(back) >= 4 * self.longest:
                common = self._common(back, base, at + 1)
                if common > base:
                    yield self._trace(back, base, common, word)
                    del scores[:common - base], back[:common - base]
                    base = common
        yield self._trace(back, base, len(word), word)

    def encode(self, word: str) -> tuple[int, ...]:
        return tuple(chain.from_iterable(self.committed(word)))


def token_counts(documents: DataFrame, model_file: str | None = None) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of each whole text; a null or empty text has none.

    ``model_file`` is read once on the driver and travels with the tasks.
    Rows are neither merged nor dropped, and other columns are not looked at.
    """
    vocabulary = Vocabulary(model_file or default_model())

    def count(batches):
        tokens = _Remembered(word_counter(vocabulary)).__getitem__
        for batch in batches:
            counts = [sum(map(tokens, _words(text))) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())], ["doc_id", "n_tokens"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(count, "doc_id long, n_tokens long")


def encode_texts(documents: DataFrame, model_file: str | None = None) -> DataFrame:
    """``doc_id``, ``token_ids`` and ``n_tokens`` of each whole text; a null or empty text has no ids."""
    vocabulary = Vocabulary(model_file or default_model())

    def encode(batches):
        tokens = _Remembered(StreamingEncoder(vocabulary).encode).__getitem__
        for batch in batches:
            texts, first = batch.column(1), 0
            ids, ends = array("i"), [0]
            for n in range(len(texts)):
                ids.extend(chain.from_iterable(map(tokens, _words(texts[n].as_py()))))
                ends.append(len(ids))
                if len(ids) >= GROUP_CHARS or n == len(texts) - 1:
                    offsets = np.array(ends, dtype=np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(first, n + 1 - first), pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(ids, np.int32))),
                         pa.array(np.diff(offsets).astype(np.int64))], ["doc_id", "token_ids", "n_tokens"])
                    first, ids, ends = n + 1, array("i"), [0]

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        encode, "doc_id long, token_ids array<int>, n_tokens long")


def decode_tokens(encoded: DataFrame, model_file: str | None = None) -> DataFrame:
    """The rows of ``encoded`` with the ``text`` that ``token_ids`` stand for.

    It equals the text that was encoded, but for U+2581, which becomes a
    blank. Any ``text`` column that ``encoded`` has is replaced. No or null ids give an empty text, and bytes that are not UTF-8 the
    replacement character.
    """
    pieces = Vocabulary(model_file or default_model()).piece_bytes()
    unknown = max(pieces) + 1  # stands for nothing

    def decode(batches):
        known = pa.array([pieces.get(i, b"") for i in range(unknown + 1)], pa.large_binary())
        for batch in batches:
            ids = batch.column("token_ids")
            ends = np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
            ids, first, done = pc.fill_null(ids.flatten(), unknown).to_numpy(zero_copy_only=False), 0, 0
            while first < len(ends):
                last = max(first + 1, int(np.searchsorted(ends, done + GROUP_CHARS, "right")))
                own = np.r_[ids[done:ends[last - 1]], unknown]
                found = known.take(pa.array(np.where((own >= 0) & (own < unknown), own, unknown)))
                # The pieces lie one behind the other, so a text is one run of their bytes.
                starts, joined = np.frombuffer(found.buffers()[1], np.int64), memoryview(found.buffers()[2] or b"")
                places = starts[np.r_[done, ends[first:last]] - done].tolist()
                texts = [str(joined[a + 1:b], "utf-8", "replace") if b > a else "" for a, b in pairwise(places)]
                yield batch.slice(first, last - first).append_column("text", pa.array(texts, pa.string()))
                first, done = last, ends[last - 1]

    encoded = encoded.drop("text")
    return encoded.mapInArrow(decode, StructType([*encoded.schema.fields, StructField("text", StringType())]))
