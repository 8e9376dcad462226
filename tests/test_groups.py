"""Counts made where the text is."""

from __future__ import annotations

from collections import Counter

import pytest

from ngramstats.operators import lines as operators
from ngramstats.plans import analytics
from tables import line, write_tables


@pytest.mark.parametrize("task_bytes", [8 << 20, 100])
def test_large_and_small_files_are_counted_alike(spark, tmp_dir, monkeypatch, task_bytes):
    monkeypatch.setattr(operators, "TASK_BYTES", task_bytes)
    texts = [(1, f"one two three {i % 4}") for i in range(20)] + [(2, "one two three"), (3, "one two"), (4, None)]
    rows = [line(i, text) | {"file_id": file} for i, (file, text) in enumerate(texts)]
    found = analytics.ngram_counts_by_file(spark, write_tables(tmp_dir, corpus_lines=rows)).collect()
    expected = Counter()
    for file, text in texts:
        words = (text or "").split()
        if len(words) >= 3:
            expected.update((file, n, " ".join(words[i:i + n])) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    assert len(found) == len(expected) and {(r.file_id, r.n, r.ngram): r.cnt for r in found} == expected


def test_ngrams_of_small_files_stay_with_their_text(spark, tmp_dir):
    folder = write_tables(tmp_dir, corpus_lines=[line(i, "one two three") for i in range(9)])
    counts = analytics.ngram_counts_by_file(spark, folder)
    plan = counts._jdf.queryExecution().executedPlan().toString()
    moved = [x for x in plan.splitlines() if "Exchange" in x]
    assert any("hashpartitioning(file_id" in x for x in moved) and not any("ngram" in x for x in moved)
