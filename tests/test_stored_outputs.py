"""Stored outputs, replayed answers and delivery reports with answers worked out by hand.

All text, paths and counts here are made up for the tests.
"""

from __future__ import annotations

import pytest

from ngramstats.plans import estimates, stored, upsert
from tables import at, line, write_tables

FIRST, SECOND = 1, 2


def stored_lines(*lines: tuple[int, str, str]) -> list[dict]:
    return [{"rec_id": i, "run_id": run, "dir_kind": kind, "part_file": "part-r-00000", "line_no": i, "value": value}
            for i, (run, kind, value) in enumerate(lines, start=1)]


LINES = stored_lines(
    (FIRST, "count", "of the cat\t4"), (FIRST, "count", "of the cat\t1"), (FIRST, "count", "of the dog\t3"), (FIRST, "count", "of the\t8"),
    (SECOND, "count", "of the end\t2"), (FIRST, "totals", "3\t8"), (FIRST, "totals", "2\t9"), (SECOND, "totals", "3\t2"), (SECOND, "totals", "3\t5"),
    (FIRST, "model", "of the cat\t5/8"), (FIRST, "model", "of the dog\t4/8"), (FIRST, "model", "of the\t8/8"), (SECOND, "model", "of the end\t2/2"))


def question(run_id: int, count_dir: str, result_dir: str, prefix: str = "of the") -> dict:
    return {"run_id": run_id, "kind": "next_word", "submitted_at": at(run_id), "in_dir": count_dir, "result_dir": result_dir, "prefix": prefix}


def text_of(spark, folder: str) -> list[str]:
    return sorted(r["value"] for r in spark.read.text(folder).collect())


@pytest.fixture(scope="module")
def outputs(tmp_path_factory):
    return write_tables(str(tmp_path_factory.mktemp("outputs")), count_file_lines=LINES)


def test_model_is_resumed_from_counts(spark, outputs):
    got = {(r["run_id"], r["ngram"]): r["fraction"] for r in stored.resume_model_from_counts(spark, outputs).collect()}
    assert got == {(FIRST, "of the cat"): "5/8", (FIRST, "of the dog"): "3/8", (FIRST, "of the"): "8/8", (SECOND, "of the end"): "2/2"}


def test_resumed_models_are_stored_by_run(spark, outputs, tmp_path):
    missing = 99
    folders = {run: (f"{tmp_path}/{run}/totals", f"{tmp_path}/{run}/model") for run in (FIRST, SECOND, missing)}
    stored.store_resumed_model(spark, outputs, folders)
    assert text_of(spark, folders[FIRST][0]) == ["2\t8", "3\t8"]
    assert text_of(spark, folders[FIRST][1]) == ["of the\t8/8", "of the cat\t5/8", "of the dog\t3/8"]
    assert text_of(spark, folders[SECOND][1]) == ["of the end\t2/2"]
    assert text_of(spark, folders[missing][1]) == []


def test_stored_totals_that_disagree_are_not_used(spark, outputs):
    got = {(r["run_id"], r["ngram"]): r["fraction"] for r in stored.model_from_stored_totals(spark, outputs).collect()}
    assert got == {(FIRST, "of the cat"): "5/8", (FIRST, "of the dog"): "3/8", (FIRST, "of the"): "8/9"}


def test_model_lines_are_checked(spark, outputs):
    got = [r["status"] for r in stored.stored_model_check(spark, outputs).orderBy("rec_id").collect()]
    assert got == ["ok", "count_mismatch", "total_mismatch", "total_mismatch"]


@pytest.mark.parametrize("few", [0, stored.SENT_TOTALS])
def test_many_totals_give_the_same_model(spark, outputs, monkeypatch, few):
    monkeypatch.setattr(stored, "SENT_TOTALS", few)
    assert stored.resume_model_from_counts(spark, outputs).count() == 4


def test_heavy_trigrams_are_found_among_more_than_a_sketch_holds(spark, tmp_path):
    rare = [f"w{i} x{i} y{i}" for i in range(40_000)]
    text = rare + ["the big one"] * 8_000 + ["the next one"] * 3_000 + ["too small here"] * 1_500
    tables = write_tables(str(tmp_path), corpus_lines=[line(i, t) for i, t in enumerate(text)])
    got = {r["ngram"]: r["cnt_est"] for r in estimates.approx_heavy_trigrams(spark, tables, phi=0.05).collect()}
    assert set(got) == {"the big one", "the next one"}
    assert 8_000 <= got["the big one"] <= 8_400 and 3_000 <= got["the next one"] <= 3_150


def test_heavy_trigrams_of_no_lines(spark, tmp_path):
    tables = write_tables(str(tmp_path), corpus_lines=[])
    assert estimates.approx_heavy_trigrams(spark, tables).collect() == []
    with pytest.raises(ValueError):
        estimates.approx_heavy_trigrams(spark, tables, phi=0.00001)


def test_new_lines_are_added_to_stored_counts(spark, tmp_path):
    tables = write_tables(str(tmp_path), count_file_lines=LINES, corpus_lines=[line(1, "of the cat", written=0), line(2, "Of the cow", written=10)])
    got = {r["ngram"]: r["cnt"] for r in upsert.upsert_counts_with_new_lines(spark, tables, run_id=FIRST, cutoff=at(10)).collect()}
    assert got == {"of the cat": 5, "of the dog": 3, "of the": 9, "of": 1, "the": 1, "cow": 1, "the cow": 1, "of the cow": 1}
