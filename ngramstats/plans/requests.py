"""Next-word requests whose answer depends on more than their own run and spelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ngramstats.functions.text import normalize_path, tokenize
from ngramstats.operators.ranking import best_per_group
from ngramstats.plans.stored import latest_model_per_corpus
from ngramstats.session import reliable_checkpoint
from ngramstats.sources import tables
from ngramstats.sources.stored import stored_counts, stored_trigrams


def answers_changed_by_newer_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests whose answer changes when their corpus's newest model run is asked instead.

    Output: ``request_id, new_run_id, old_word, new_word``; a word is null
    where a run has no answer.
    """
    runs = tables.model_runs(spark, data_dir).where(F.col("kind") == "ngram_model").select("run_id", normalize_path("in_dir").alias("in_dir"))
    newest = latest_model_per_corpus(spark, data_dir).select("in_dir", F.col("run_id").alias("new_run_id"))
    moves = runs.join(newest, "in_dir").where(F.col("run_id") != F.col("new_run_id")).select(F.col("run_id").alias("old_run_id"), "new_run_id")
    requests = tables.prefix_requests(spark, data_dir).select("request_id", F.col("count_run_id").alias("old_run_id"), "prefix").join(moves, "old_run_id")
    asked = requests.select(F.explode(F.array("old_run_id", "new_run_id")).alias("run_id"), "prefix").distinct()
    trigrams = stored_trigrams(tables.count_file_lines(spark, data_dir)).join(asked, ["run_id", "prefix"], "left_semi")
    best = reliable_checkpoint(best_per_group(trigrams, ["run_id", "prefix"], "cnt", "word"))
    for which in ("old", "new"):
        answer = best.select(F.col("run_id").alias(f"{which}_run_id"), "prefix", F.col("word").alias(f"{which}_word"))
        requests = requests.join(answer, [f"{which}_run_id", "prefix"], "left")
    return requests.where(~F.col("old_word").eqNullSafe(F.col("new_word"))).select("request_id", "new_run_id", "old_word", "new_word")


def _with_one_left_out(text: str) -> F.Column:
    """A text, and all that one character less makes of it."""
    c = F.col(text)
    shorter = F.transform(F.sequence(F.lit(1), F.length(c)), lambda i: F.concat(F.substring(c, F.lit(1), i - 1), F.substring(c, i + 1, F.length(c))))
    return F.array_distinct(F.array_append(F.when(F.length(c) > 0, shorter).otherwise(F.array().cast("array<string>")), c))


def correct_mistyped_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer requests that hold an unknown word by the stored prefix that is one typing error away.

    Output: ``request_id``, the prefix probably ``meant``, and its best next
    ``word`` with its count ``cnt``. Of several such prefixes, the one with
    the most frequent continuation counts.

    Two texts that differ by one character are equal once a character is left
    out of one or both. So candidates are found by an equi-join on these
    shortened forms, and only they are compared.
    """
    words = tokenize("prefix")
    requests = tables.prefix_requests(spark, data_dir).select("request_id", F.col("count_run_id").alias("run_id"), F.slice(words, -2, 2).alias("words"))
    requests = requests.where(F.size("words") == 2).select("request_id", "run_id", "words", F.array_join("words", " ").alias("text"))
    counts = stored_counts(tables.count_file_lines(spark, data_dir))
    asked = requests.select("run_id", "text", "words").distinct()
    known = counts.select("run_id", F.explode(F.split("ngram", " ", -1)).alias("word")).distinct()
    missing = asked.select("run_id", "text", F.explode("words").alias("word")).join(known, ["run_id", "word"], "left_anti")
    mistyped = missing.select("run_id", "text").distinct().withColumn("form", F.explode(_with_one_left_out("text")))
    trigrams = stored_trigrams(tables.count_file_lines(spark, data_dir)).join(mistyped.select("run_id").distinct(), "run_id", "left_semi")
    # Each prefix is represented by its best n-gram, so a frequent prefix is not compared more often than others.
    best = best_per_group(trigrams, ["run_id", "prefix"], "cnt", "word").withColumn("form", F.explode(_with_one_left_out("prefix")))
    near = mistyped.join(best, ["run_id", "form"]).where(F.levenshtein("text", "prefix") == 1)
    order = F.struct(F.bitwise_not("cnt").alias("less"), F.concat_ws(" ", "prefix", "word").alias("ngram"), "prefix", "word", "cnt")
    chosen = near.groupBy("run_id", "text").agg(F.min(order).alias("best"))
    return requests.join(chosen, ["run_id", "text"]).select("request_id", F.col("best.prefix").alias("meant"), "best.word", "best.cnt")
