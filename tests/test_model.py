"""The corpus model on small, hand-checked inputs.

All text here is made up for the tests.
"""

from __future__ import annotations

import os
from collections import Counter

import pytest

from ngramstats.plans import steps
from tables import line, write_tables


def brute_force_counts(texts: list[str]) -> Counter:
    """Count n-grams the slow, obvious way, for comparison."""
    import re
    out: Counter = Counter()
    for text in texts:
        for phys in re.split(r"\r\n|\r|\n", text):
            toks = re.findall(r"[a-z0-9]+", re.sub(r"[^A-Za-z0-9]", " ", phys).lower())
            if len(toks) < 3:
                continue
            for n in (1, 2, 3):
                for i in range(len(toks) - n + 1):
                    out[(n, " ".join(toks[i:i + n]))] += 1
    return out


TEXTS = {
    1: "The cat sat on the mat.",
    2: "the CAT sat\r\nthe dog ran far\nhi there",
    3: "don't stop me now\n",
    4: "@ @ @ @",
    5: "café au lait is hot",
}


@pytest.fixture(scope="module")
def small_dir(tmp_path_factory):
    rows = [line(i, t, read=i) for i, t in TEXTS.items()]
    # Odd rows: a null value, and a redelivery of line 1 read later with other text.
    rows.append(line(6, None))
    rows.append(line(1, "ignored older copy of the first line", read=-5))
    rows.append(line(7, "b b b", read=3))
    rows.append(line(7, "a a a", read=3))
    return write_tables(str(tmp_path_factory.mktemp("small")), corpus_lines=rows)


def test_steps_agree_with_the_model(spark, small_dir):
    tri = {r["ngram"] for r in steps.trigrams(spark, small_dir).collect()}
    assert "the cat sat" in tri
    seq = [r["ngram"] for r in steps.sort_by_ngram(spark, small_dir).orderBy("seq").collect()]
    assert seq == sorted(seq, key=lambda s: s.encode())
    best = steps.top_continuation(spark, small_dir, "the cat").collect()
    assert [(r["word"], r["cnt"]) for r in best] == [("sat", 2)]
    assert steps.top_continuation(spark, small_dir, "no such").count() == 0
