"""Sketches of large sets keep similar sets together and tell others apart."""

from __future__ import annotations

import numpy as np

from ngramstats.llm import jaccard_join


def test_sketches_of_any_length_find_similar_sets_only():
    rng = np.random.default_rng(5)
    sets = []
    for size in (3, 900, 4000, 9000, 17_000):
        base = rng.integers(0, 1 << 63, size, dtype=np.uint64)
        for share in (0, 0.1, 0.11, 0.2):  # of the elements, replaced or added
            other = rng.integers(0, 1 << 63, int(share * size), dtype=np.uint64)
            sets += [np.unique(np.r_[base[len(other):], other]), np.unique(np.r_[base, other])]
        sets += [np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64)) for _ in range(3)]
    similar = jaccard_join.Similarity(80)
    sizes, sketches = np.array([len(s) for s in sets]), jaccard_join.Sketches([jaccard_join.sketch_of(s) for s in sets])
    assert len(set(sketches.length.tolist())) > 3
    for i, own in enumerate(sets):
        others = np.delete(np.arange(len(sets)), i)
        both = np.array([len(np.intersect1d(own, sets[j], assume_unique=True)) for j in others])
        found = sketches.likely(i, others, sizes, similar)
        assert set(others[100 * both >= 80 * (sizes[others] + len(own) - both)]) <= set(found)
        if len(own) > 100:
            assert not set(others[both == 0]) & set(found)
        assert found.tolist() == sorted(found.tolist())
