"""Jobs over text folders, safe writers and status reports, with answers worked out by hand."""

from __future__ import annotations

import math
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from ngramstats.plans import analytics, stored
from tables import CORPUS_LINES, line, write_tables


def _stored(rows: list[tuple[str, str]], run_id: int = 1) -> list[dict]:
    return [{"rec_id": 100 * run_id + i, "run_id": run_id, "dir_kind": kind, "part_file": "part-r-00000", "line_no": i, "value": value}
            for i, (kind, value) in enumerate(rows)]


def test_requests_fall_back_to_one_word(spark, tmp_dir):
    folder = write_tables(tmp_dir, count_file_lines=_stored(
        [("count", v) for v in ("of the b\t3", "of the a\t3", "the end\t9", "x the c\t-", "no tab")]))
    asks = ["Of  The", "by the", "the", "end", None, "..."]
    pq.write_table(pa.table({"request_id": pa.array(range(6), pa.int64()), "count_run_id": pa.array([1] * 6, pa.int64()),
                             "prefix": pa.array(asks, pa.string())}), f"{folder}/prefix_requests.parquet")
    found = {tuple(r) for r in stored.answer_requests_with_backoff(spark, folder).collect()}
    assert found == {(0, "a", 3, 3), (1, "end", 9, 2), (2, "end", 9, 2)}


def test_keywords_of_a_corpus(spark, tmp_dir):
    folder = write_tables(tmp_dir, corpus_files=[{"file_id": 1, "corpus": "x"}, {"file_id": 2, "corpus": "y"}], corpus_lines=[
        line(1, "cat " * 30 + "dog " * 10), line(2, "cat " * 10 + "dog " * 30, file_id=2), line(3, "cat " * 99, file_id=3)])
    expected = 2 * (30 * math.log(30 / 20) + 10 * math.log(10 / 20))  # 10.47, just under the usual limit
    assert analytics.corpus_keywords(spark, folder).count() == 0
    found = analytics.corpus_keywords(spark, folder, min_score=1.0).collect()
    assert {(r.corpus, r.word) for r in found} == {("x", "cat"), ("y", "dog")}
    assert found[0].score == pytest.approx(expected)
