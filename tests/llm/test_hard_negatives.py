"""Hard negatives against a plain version with Python's integers."""

from __future__ import annotations

from math import floor, isfinite

import numpy as np
import pytest
from pyspark.sql import functions as F

from ngramstats.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, id string, anchor int"


def _plain(rows, is_anchor):
    usable = [(i, label, [floor(256 * float(np.float32(x))) for x in v]) for i, label, v, *_ in rows
              if label is not None and v is not None and all(x is not None and isfinite(x) for x in v)]
    found = set()
    for anchor, label, a in usable:
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, b, strict=False)), i, other) for i, other, b in usable if i != anchor)
        for positive, i, _ in [s for s in scored if s[2] == label][:5]:
            inside = [s for s in scored if s[2] != label and 80 * -positive <= 100 * -s[0] <= 100 * -positive][:5]
            found |= {(anchor, i, rank, n, -positive, -score) for rank, (score, n, _) in enumerate(inside, 1)}
    return found


@pytest.mark.parametrize("sent", [50_000, 4])
def test_negatives_equal_a_plain_version(spark, monkeypatch, sent):
    monkeypatch.setattr(hard_negatives, "ANCHORS_SENT", sent)
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 64)
    random = np.random.default_rng(3)
    centres = random.normal(size=(3, 6))
    rows = [(i, int(random.integers(4)), (centres[i % 3] + random.normal(size=6) / 5).tolist(), "x", 1) for i in range(300)]
    rows += [(300 + i, i % 3, centres[0].tolist(), "x", 1) for i in range(40)]  # many equal vectors
    rows += [(400, None, [1.0], "x", 1), (401, 1, None, "x", 1), (402, 1, [1.0, None], "x", 1), (403, 1, [float("nan")], "x", 1),
             (410, 1, [float("inf")], "x", 1), (404, 1, [], "x", 1), (420, 2, [3.0, -2.0], "x", 1), (430, 9, [1.0], "x", 1)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = [tuple(r) for r in hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()]
    expected = _plain(rows, lambda i: i % 10 == 0)
    assert len(found) == len(expected) > 100 and set(found) == expected
    assert hard_negatives.hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_products_are_exact(spark):
    random = np.random.default_rng(4)
    for width, size in ((3, 2**23), (2500, 2**15), (1, 2**24)):
        a, b = (random.integers(-size, size, (20, width)) for _ in range(2))
        primes = hard_negatives.primes_for(width, width * size * size)
        found = hard_negatives.inner_products(hard_negatives.remainders(a, primes), hard_negatives.remainders(b, primes), primes)
        assert (found == a @ b.T).all()
