"""Analytics hold one table of n-grams at a time, and read the text once."""

from __future__ import annotations

import datetime as dt

from ngramstats.plans import analytics
from tables import UTC, line, write_tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_a_corpus_is_counted_without_counts_of_its_files(spark, tmp_dir):
    folder = write_tables(tmp_dir, corpus_lines=[line(1, "a b c"), line(2, "a b c", file_id=2), line(3, "a b c", file_id=3)],
                          corpus_files=[{"file_id": 1, "corpus": "x"}, {"file_id": 2, "corpus": "x"}])
    model = analytics.ngram_model_by_corpus(spark, folder)
    assert "HashAggregate(keys=[file_id" not in _plan(model)
    assert {(r.corpus, r.fraction) for r in model.where("n = 3").collect()} == {("x", "2/2"), (None, "1/1")}


def test_vocabularies_are_compared_without_reading_the_text_again(spark, tmp_dir):
    folder = write_tables(tmp_dir, corpus_lines=[line(1, "a b c"), line(2, "b c d", file_id=2)],
                          corpus_files=[{"file_id": 1, "corpus": "x"}, {"file_id": 2, "corpus": "y"}])
    overlap = analytics.corpus_vocabulary_overlap(spark, folder)
    assert not any("corpus_lines" in f for f in overlap.inputFiles())
    assert [tuple(r) for r in overlap.collect()] == [("x", "y", 2, 4, 0.5)]


def test_a_trend_needs_one_aggregate_of_trigrams(spark, tmp_dir):
    folder = write_tables(tmp_dir, corpus_lines=[line(1, "a b c"), line(2, "a b c d", written=60), line(3, "b c d", written=60)])
    trend = analytics.trending_trigrams(spark, folder, cutoff=dt.datetime(2026, 11, 1, 0, 30, tzinfo=UTC), min_recent=1)
    assert _plan(trend).count("HashAggregate") == 2
    assert [tuple(r) for r in trend.collect()] == [("b c d", 2, 0, 3.0, 1), ("a b c", 1, 1, 1.0, 2)]
