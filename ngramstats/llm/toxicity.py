"""Find toxic documents, and the sentences that make them so, from document labels.

Multiple-instance learning: nobody labels sentences, but a document is toxic
if at least one of its sentences is. Each sentence gets a probability from its
words, a document the noisy-or of its sentences', and the word weights are
fitted so that this agrees with the documents' labels. The sentences' own
probabilities then show where the trouble is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ngramstats.llm.hashing import TextBlock, text_blocks

#: Bits of a word's hash that select its weight.
WEIGHT_BITS = 18
#: Besides the word itself, its first so many bytes have weights, since insults are inflected and compounded.
STEMS = (4, 5, 6, 7)
#: Only words and stems that toxic documents have more often have a weight, at this log-likelihood ratio or more.
LEAST_EVIDENCE = 15.0
#: What a sentence without telling words has in log odds, before fitting.
START = -6.0

_ENDS = np.zeros(256, dtype=bool)
_ENDS[[ord(c) for c in ".!?\n"]] = True


def _sentences(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """The first word of each sentence, and for each word a row with the features of itself and its stems."""
    number = np.cumsum(_ENDS[block.data])[block.start]
    docs = block.word_docs()
    first = np.flatnonzero(np.r_[True, (number[1:] != number[:-1]) | (docs[1:] != docs[:-1])][:len(docs)])
    shift = np.uint64(64 - WEIGHT_BITS)
    features = np.empty((len(docs), 1 + len(STEMS)), dtype=np.int32)
    features[:, 0] = block.word_hashes() >> shift
    for i, length in enumerate(STEMS, 1):
        ends = block.start + length
        stem = block.word_hashes(ends=np.minimum(ends, block.end)) * np.uint64(2 * length + 1) >> shift
        features[:, i] = np.where(ends <= block.end, stem, features[:, 0])  # a shorter word stands for itself
    return first, features


def _softplus(x: np.ndarray) -> np.ndarray:
    """Minus the log of the probability that a sentence with log odds x is clean."""
    return np.logaddexp(0.0, x)


def _probability(x: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0.0, -x))


def _evidence(a: np.ndarray, b: np.ndarray, all_a: int, all_b: int) -> np.ndarray:
    """Log-likelihood ratio of a feature's counts in two groups; 0 where the first has it less often."""
    expected = (a + b) / (all_a + all_b)
    ratio = np.zeros(len(a))
    for seen, size in ((a, all_a), (b, all_b)):
        for part, share in ((seen, expected), (size - seen, 1 - expected)):
            some = part > 0
            ratio[some] += 2 * part[some] * np.log(part[some] / (size * share[some]))
    return np.where(a * all_b > b * all_a, ratio, 0.0)


@dataclass
class Model:
    """Log odds that each word adds to its sentence's."""

    start: float
    weights: np.ndarray

    def sentence_odds(self, first: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Log odds of sentences that begin with the words ``first``."""
        return self.start + np.add.reduceat(self.weights[words].sum(axis=1), first) if len(first) else np.zeros(0)


def _featured(texts: list[pa.Array]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each block of texts: its sentences' documents, and the sentence and feature of every word and stem."""
    before = 0
    for column in texts:
        for block in text_blocks(column, lower=True, letters=True):
            first, words = _sentences(block)
            sentence = np.repeat(np.arange(len(first), dtype=np.int32), np.diff(np.r_[first, len(words)]) * words.shape[1])
            yield block.word_docs()[first] + before, sentence, words.ravel()
            before += len(block)


def fit(texts: list[pa.Array], labels: np.ndarray, rounds: int = 100, rate: float = 0.2, decay: float = 1e-3) -> Model:
    """Fit the word weights to document labels by gradient descent on the noisy-or's log loss.

    The texts are gone through twice, first to choose the features and then to
    keep those alone, so memory holds no more than a block's other words.
    """
    weights, start, positive, n_docs = np.zeros(1 << WEIGHT_BITS), START, labels > 0, len(labels)
    if not 0 < positive.sum() < n_docs:
        return Model(start, weights)
    toxic, other = np.zeros(len(weights), np.int64), np.zeros(len(weights), np.int64)
    for doc, sentence, word in _featured(texts):
        in_docs = np.unique(word.astype(np.int64) * n_docs + doc[sentence])
        of_toxic = positive[in_docs % n_docs]
        toxic += np.bincount(in_docs[of_toxic] // n_docs, minlength=len(weights))
        other += np.bincount(in_docs[~of_toxic] // n_docs, minlength=len(weights))
    known = _evidence(toxic, other, positive.sum(), (~positive).sum()) >= LEAST_EVIDENCE
    docs, sentences, words, before = [], [], [], 0
    for doc, sentence, word in _featured(texts):
        chosen = known[word]
        docs.append(doc)
        sentences.append(sentence[chosen].astype(np.int64) + before)
        words.append(word[chosen])
        before += len(doc)
    if not before:
        return Model(start, weights)
    doc, sentence, word = (np.concatenate(x) for x in (docs, sentences, words))
    used, word = np.unique(word, return_inverse=True)
    w = np.zeros(len(used) + 1)
    w[-1] = start
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, rounds + 1):
        odds = w[-1] + np.bincount(sentence, w[word], len(doc))
        total = np.maximum(np.bincount(doc, _softplus(odds), n_docs), 1e-12)  # minus the log of "no sentence is toxic"
        slope = np.where(positive, -1 / np.expm1(np.minimum(total, 500)), 1.0) / n_docs
        by_sentence = slope[doc] * _probability(odds)
        gradient = np.r_[np.bincount(word, by_sentence[sentence], len(used)), by_sentence.sum()]
        gradient[:-1] += decay * w[:-1] / n_docs
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        w -= rate * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    weights[used] = w[:-1]
    return Model(float(w[-1]), weights)


def train(documents: DataFrame, labels: DataFrame, most_documents: int = 3000, most_bytes: int = 64 << 20) -> Model:
    """Fit a model to at most ``most_documents`` toxic and twice as many other labelled documents.

    Together they have at most ``most_bytes`` of text, which bounds the memory
    of the fit; the first that goes beyond this and all after it are not used.

    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0); rows with nulls are left
    out. Which documents are used follows from a hash of their ids.
    """
    chosen = None
    for toxic, most in ((1, most_documents), (0, 2 * most_documents)):
        some = labels.filter(F.col("toxic") == toxic).select("doc_id", F.col("toxic").cast("int").alias("toxic")).filter("doc_id is not null")
        some = some.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        chosen = some if chosen is None else chosen.union(some)
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    sizes = texts.select("doc_id", F.octet_length("text").alias("bytes")).join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "toxic").agg(F.sum("bytes").alias("bytes"))
    so_far = F.sum("bytes").over(Window.orderBy(F.xxhash64("doc_id"), "doc_id"))  # a row a chosen document
    chosen = sizes.withColumn("so_far", F.coalesce(so_far, F.lit(0))).filter(F.col("so_far") <= most_bytes).select("doc_id", "toxic")
    rows = texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic").toArrow()
    order = np.argsort(rows["doc_id"].to_numpy(), kind="stable")
    rows = rows.take(pa.array(order))
    return fit(rows["text"].chunks, rows["toxic"].to_numpy())


def score(documents: DataFrame, model: Model, offending: float = 0.5) -> DataFrame:
    """``doc_id``, ``score`` and the ``sentences`` whose own score reaches ``offending``.

    A sentence is given by its ``start`` and ``end`` in code points, end
    exclusive, and its ``score``. Null, empty and wordless texts score 0 and
    have no sentences. Other columns are not looked at.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def rate(batches):
        fitted = shared.value
        for batch in batches:
            for block in text_blocks(batch.column(1), lower=True, letters=True):
                first, words = _sentences(block)
                odds = fitted.sentence_odds(first, words)
                docs = block.word_docs()[first]
                total = np.bincount(docs, _softplus(odds), len(block)) if len(first) else np.zeros(len(block))
                own = _probability(odds)
                bad = np.flatnonzero(own >= offending)
                letters = np.r_[0, np.cumsum((block.data & 0xC0) != 0x80)]
                from_, to = block.start[first[bad]], block.end[np.r_[first[1:], len(words)][bad] - 1]
                zero = letters[block.offsets[docs[bad]]]
                spans = pa.StructArray.from_arrays(
                    [pa.array((letters[from_] - zero).astype(np.int32)), pa.array((letters[to] - zero).astype(np.int32)), pa.array(own[bad])],
                    ["start", "end", "score"])
                offsets = np.searchsorted(docs[bad], np.arange(len(block) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, len(block)), pa.array(-np.expm1(-total)), pa.ListArray.from_arrays(pa.array(offsets), spans)],
                    ["doc_id", "score", "sentences"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        rate, "doc_id long, score double, sentences array<struct<start: int, end: int, score: double>>")
