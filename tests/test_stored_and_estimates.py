"""Jobs over stored run outputs, estimates and streams, on small built tables.

All text, paths and counts here are made up for the tests.
"""

from __future__ import annotations

import pytest

from ngramstats.plans import estimates, stored
from tables import line, write_tables

RUN_A, RUN_B, ASK = 10, 20, 30


def count_line(rec_id: int, run_id: int, value: str, kind: str = "count") -> dict:
    return {"rec_id": rec_id, "run_id": run_id, "dir_kind": kind, "part_file": "part-r-00000",
            "line_no": rec_id, "value": value}


CORPUS = [line(i, t, read=i, written=60 * i) for i, t in enumerate([
    "the cat sat on the mat", "the cat sat again", "a dog and the cat sat",
    "one two three four five", "one two three", "the cat ran", "THE CAT SAT"], start=1)]


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    rows = CORPUS + [line(2, "the cat sat again", read=-1), line(99, None)]
    return write_tables(str(tmp_path_factory.mktemp("corpus")), corpus_lines=rows)


def test_sample_is_reproducible_and_scaled(spark, corpus_dir):
    a = sorted(estimates.sampled_ngram_model(spark, corpus_dir, rate=0.5, seed=7).collect())
    b = sorted(estimates.sampled_ngram_model(spark, corpus_dir, rate=0.5, seed=7).collect())
    assert a == b
    assert all(r["cnt_est"] == r["cnt"] * 2 for r in a)
