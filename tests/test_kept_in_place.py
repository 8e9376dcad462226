"""Large tables stay where they are when few rows are looked up in them."""

from __future__ import annotations

import pytest

from ngramstats import session
from ngramstats.plans import analytics
from tables import line, write_tables


@pytest.fixture
def no_automatic_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_a_chain_sends_its_last_words_to_the_table(spark, tmp_dir, monkeypatch, no_automatic_broadcast):
    folder, plans, checkpoint = write_tables(tmp_dir, corpus_lines=[line(1, "of the sea and land")]), [], session.reliable_checkpoint
    monkeypatch.setattr(session, "reliable_checkpoint", lambda df: plans.append(_plan(df)) or checkpoint(df))
    chain = analytics.greedy_continuation_chain(spark, folder).orderBy("step").collect()
    assert [r.word for r in chain] == ["sea", "and", "land"]
    assert len(plans) == 5 and not any("Exchange hashpartitioning" in p for p in plans[1:])
