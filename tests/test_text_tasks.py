from __future__ import annotations

from ngramstats.operators import lines as operators
from ngramstats.operators.lines import kept_lines, model_lines, tokenized
from tables import line, write_tables


def test_each_line_is_searched_for_words_once(spark):
    lines = kept_lines(tokenized(spark.range(3).selectExpr("concat_ws(' ', id, 'two', 'three') AS line")))
    plan = lines.groupBy("n_tokens").count()._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_") == 1


def test_a_larger_corpus_is_dealt_out_to_more_tasks(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr(operators, "TASK_BYTES", 100)
    folder = write_tables(tmp_dir, corpus_lines=[line(i, "one two three four") for i in range(60)])
    lines = model_lines(spark.read.parquet(f"{folder}/corpus_lines.parquet"))
    sizes = lines.rdd.glom().map(len).collect()
    assert len(sizes) == 11 and sum(sizes) == 60 and max(sizes) <= 20
