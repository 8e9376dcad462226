"""The answer index, requests that change or are mistyped, and withdrawn files."""

from __future__ import annotations

import os

import pytest

from ngramstats.plans import answer_index, requests, requests_sql
from oracle import assert_same_rows, duck
from tables import write_tables


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_jobs_match_reference_sql(spark, data_root, scale):
    path = os.path.join(data_root, scale)
    con = duck(path)
    for job, sql in ((answer_index.prefix_answer_index, requests_sql.ANSWER_INDEX_SQL),
                     (requests.answers_changed_by_newer_run, requests_sql.CHANGED_ANSWERS_SQL),
                     (requests.correct_mistyped_requests, requests_sql.CORRECTED_REQUESTS_SQL)):
        assert_same_rows(job(spark, path), con, sql)


def _stored(*rows):
    return [{"rec_id": i, "run_id": run, "dir_kind": "count", "part_file": "p", "line_no": i, "value": value} for i, (run, value) in enumerate(rows)]


def test_index_answers_from_one_bucket(spark, tmp_dir):
    rows = [(1, "a b c\t3"), (1, "a b d\t3"), (1, "a b c\t1"), (2, "a b e\t9"), (1, "x y\t5"), (1, "q r s\tbad")]
    folder = write_tables(f"{tmp_dir}/t", count_file_lines=_stored(*rows, *((3, f"p{i} q w\t{i}") for i in range(200))))
    path = f"{tmp_dir}/index"
    for _ in range(2):  # the second run replaces the first
        answer_index.store_answer_index(spark, folder, path, buckets=8)
    assert answer_index.read_answer_index(spark, path).count() == 203
    asked = answer_index.answer_from_index(spark, path, 1, "a b", buckets=8)
    assert [tuple(r) for r in asked.collect()] == [("c", 3)]
    assert len({f.split("/bucket=")[1].split("/")[0] for f in asked.inputFiles()}) <= 8
    plan = asked._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "bucket" in plan.split("PartitionFilters: [")[1].split("]")[0] and "EqualTo(prefix,a b)" in plan
    assert answer_index.answer_from_index(spark, path, 1, "no such", buckets=8).collect() == []
