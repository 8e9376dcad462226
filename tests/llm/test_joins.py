"""Jaccard join, passage removal and nearest vectors against brute force."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ngramstats.llm import jaccard_join, nearest_vectors, repeated_passages


def _texts(seed: int) -> list[str | None]:
    """Groups of edited copies of all sizes, and odd texts."""
    rng, texts = random.Random(seed), []
    for _ in range(20):
        base = [f"w{rng.randrange(300)}" for _ in range(rng.choice([1, 2, 5, 10, 15, 20, 25, 40, 100]))]
        for _ in range(rng.choice([1, 2, 5, 20])):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 1, 2, 4])):
                copy[rng.randrange(len(copy))] = f"w{rng.randrange(20)}"
            texts.append(" ".join(copy))
    return [*texts, "", None, " \n ", texts[0].upper()]


@pytest.mark.parametrize(("percent", "words"), [(90, 3), (80, 5), (80, 2)])
@pytest.mark.parametrize("block_rows", [16_384, 3])
def test_similar_groups_equal_all_pairs(spark, monkeypatch, percent, words, block_rows):
    monkeypatch.setattr(jaccard_join, "BLOCK_ROWS", block_rows)
    texts = _texts(words)
    sets = []
    for text in texts:
        own = (text or "").lower().split()
        sets.append({tuple(own[i:i + words]) for i in range(len(own) - words + 1)} or ({tuple(own)} if own else set()))
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = [new if g == old else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("key", F.lit(1))
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_groups(docs, percent, words).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in range(len(texts))}


def test_only_similar_sets_meet_in_lists():
    rng, similar = np.random.default_rng(2), jaccard_join.Similarity(80)

    def keys(hashes):
        return set(jaccard_join.list_keys(np.sort(hashes), similar).tolist())

    seen: set[int] = set()
    for n in range(11, 811, 2):
        own = rng.integers(0, 2**64, n, dtype=np.uint64, endpoint=False)
        least = -(-80 * n // 100)  # a part of the set that is just similar to it
        assert keys(own) & keys(own[:least])
        assert not seen & keys(own)
        seen |= keys(own)


def test_sets_go_to_no_more_lists_than_needed():
    rng, similar = np.random.default_rng(4), jaccard_join.Similarity(80)
    for n in (12, 40, 150, 800):
        hashes = np.sort(rng.integers(0, 2**64, n, dtype=np.uint64, endpoint=False))
        assert len(jaccard_join.list_keys(hashes, similar)) == sum(differ + 1 for _, _, differ in similar.size_classes(n))


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert jaccard_join.similar_groups(docs).count() == 0
    assert repeated_passages.remove_repeated_passages(docs).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest_vectors.nearest_vectors(vectors, F.lit(True)).count() == 0


def test_removed_passages_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "BUCKET_BYTES", 2000)
    rng = random.Random(3)
    passages = [[rng.choice("abcdefgé") + str(rng.randrange(9)) for _ in range(40)] for _ in range(5)]
    texts: list[str | None] = [None, ""]
    for _ in range(120):
        words = []
        for _ in range(rng.choice([0, 1, 2, 4])):
            words += [str(rng.randrange(99)) for _ in range(rng.randrange(15))] + rng.choice(passages)[rng.randrange(20):]
        texts.append(rng.choice(["", " "]) + rng.choice([" ", "\t\n"]).join(words))
    ids = list(range(len(texts)))
    rng.shuffle(ids)
    first: dict[tuple, int] = {}
    for i, text in zip(ids, texts, strict=True):
        words = (text or "").split()
        for j in range(len(words) - 12):
            run = tuple(words[j:j + 13])
            first[run] = min(i, first.get(run, i))
    docs = spark.createDataFrame(list(zip(ids, texts, strict=True)), "doc_id long, text string").repartition(4)
    found = {r.doc_id: r for r in repeated_passages.remove_repeated_passages(docs).collect()}
    for i, text in zip(ids, texts, strict=True):
        words = (text or "").split()
        gone = {k for j in range(len(words) - 12) if first[tuple(words[j:j + 13])] < i for k in range(j, j + 13)}
        assert found[i].n_words == len(words)
        assert {k for s in found[i].removed for k in range(s.start, s.end)} == gone
        assert found[i].text == " ".join(w for k, w in enumerate(words) if k not in gone)


def test_nearest_vectors_reach_the_recall(spark, monkeypatch):
    monkeypatch.setattr(nearest_vectors, "PART_ROWS", 300)
    monkeypatch.setattr(nearest_vectors, "SAMPLE_ROWS", 400)
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((8, 16))
    vectors = centres[rng.integers(0, 8, 1500)] + 0.4 * rng.standard_normal((1500, 16))
    vectors[200:300] = vectors[200]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1500, None), (1550, [0.0] * 16), (1600, [float("nan")] * 16), (1650, [None] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found: dict[int, list] = {}
    for r in nearest_vectors.nearest_vectors(table, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert sorted(found) == list(range(0, 1500, 50))
    hits = 0
    for query, own in found.items():
        score = nearest_vectors.cosine(vectors, vectors[query])
        score[query] = -2
        hits += len(set(own) & set(np.lexsort((np.arange(1500), -score))[:5].tolist()))
    assert hits >= 0.9 * 5 * len(found)
    assert found[250] == [200, 201, 202, 203, 204]
