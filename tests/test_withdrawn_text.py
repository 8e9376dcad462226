"""Text of unregistered files taken out of stored counts."""

from __future__ import annotations

import pytest

from ngramstats.plans import upsert
from tables import line, write_tables


@pytest.mark.parametrize("sent", [0, 4_000_000])
def test_withdrawn_text_is_taken_out_whether_sent_or_moved(spark, tmp_dir, monkeypatch, sent):
    monkeypatch.setattr(upsert, "SENT_NGRAMS", sent)
    rows = [line(1, "a b c") | {"file_id": 1}, line(2, "a b d") | {"file_id": 2}]
    files = [{"file_id": 1, "corpus": "x", "path": "/x", "added_at": rows[0]["read_at"]}]
    folder = write_tables(tmp_dir, corpus_lines=rows, corpus_files=files)
    counts = spark.createDataFrame([(1, "a", 2), (1, "d", 1), (1, "b", 2), (1, "c", 1), (2, "a b", 2)], "n int, ngram string, cnt long")
    found = {r.ngram: (r.cnt, r.removed) for r in upsert.counts_without_unregistered_files(spark, folder, counts).collect()}
    assert found == {"a": (1, 1), "b": (1, 1), "c": (1, 0), "a b": (1, 1)}
