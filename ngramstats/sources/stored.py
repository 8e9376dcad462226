"""Parsing the text lines that earlier model runs stored.

Stored outputs come in three kinds of ``key<TAB>value`` lines:

* ``count``: ``ngram<TAB>cnt``
* ``totals``: ``n<TAB>total``
* ``model``: ``ngram<TAB>cnt/total``

A line splits at its first tab; both sides lose characters U+0000..U+0020 at
their ends. Integers are an optional sign plus digits within signed 64 bits.
The n-gram is the stripped key, kept as stored (case and inner spaces count),
and its order is the number of its parts split on single spaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ngramstats.functions.text import INTEGER_TEXT, parse_int64, strip_control

COUNT, TOTALS, MODEL = "count", "totals", "model"


def split_stored(lines: DataFrame) -> DataFrame:
    """Add ``has_tab``, ``key`` and ``val`` (both stripped) to stored lines."""
    kv = F.split(F.col("value"), "\t", 2)
    has_tab = F.instr(F.col("value"), "\t") > 0
    return (lines
            .withColumn("has_tab", has_tab)
            .withColumn("key", F.when(has_tab, strip_control(F.get(kv, 0))))
            .withColumn("val", F.when(has_tab, strip_control(F.get(kv, 1)))))


def _with_order(df: DataFrame) -> DataFrame:
    parts = F.split(F.col("key"), " ", -1)
    return df.withColumn("n", F.size(parts).cast("int"))


def parse_count_lines(lines: DataFrame) -> DataFrame:
    """Parse count lines. Adds ``ngram, n, cnt`` and ``reason``.

    ``reason`` is null for a well-formed line, ``'no_tab'`` when the value has
    no tab, else ``'bad_count'``.
    """
    df = split_stored(lines).withColumn("cnt", parse_int64("val"))
    reason = (F.when(~F.col("has_tab"), F.lit("no_tab"))
               .when(F.col("cnt").isNull(), F.lit("bad_count")))
    return _with_order(df.withColumn("reason", reason).withColumnRenamed("key", "ngram")
                         .withColumn("key", F.col("ngram")))


def stored_counts(count_file_lines: DataFrame) -> DataFrame:
    """Well-formed ``count`` lines: ``rec_id, run_id, ngram, n, cnt``."""
    parsed = parse_count_lines(count_file_lines.where(F.col("dir_kind") == COUNT))
    return parsed.where(F.col("reason").isNull()).select("rec_id", "run_id", "ngram", "n", "cnt")


def malformed_counts(count_file_lines: DataFrame) -> DataFrame:
    """Malformed ``count`` lines: ``rec_id, run_id, reason``."""
    parsed = parse_count_lines(count_file_lines.where(F.col("dir_kind") == COUNT))
    return parsed.where(F.col("reason").isNotNull()).select("rec_id", "run_id", "reason")


def run_counts(count_file_lines: DataFrame) -> DataFrame:
    """Counts per run and distinct stored n-gram; repeated lines add up.

    Output: ``run_id, ngram, n, cnt``.
    """
    return (stored_counts(count_file_lines)
            .groupBy("run_id", "ngram", "n").agg(F.sum("cnt").alias("cnt")))


def stored_totals_lines(count_file_lines: DataFrame) -> DataFrame:
    """Parsed ``totals`` lines: ``rec_id, run_id, n BIGINT, total BIGINT``.

    Lines whose two sides are not both integers are dropped.
    """
    df = split_stored(count_file_lines.where(F.col("dir_kind") == TOTALS))
    df = df.select("rec_id", "run_id", parse_int64("key").alias("n"), parse_int64("val").alias("total"))
    return df.where(F.col("n").isNotNull() & F.col("total").isNotNull())


def run_order_totals(count_file_lines: DataFrame) -> DataFrame:
    """One row per run and stored order: ``run_id, n, lines, total``.

    ``total`` is set only when exactly one parsed totals line has that order.
    """
    return (stored_totals_lines(count_file_lines)
            .groupBy("run_id", "n")
            .agg(F.count(F.lit(1)).alias("lines"), F.first("total").alias("any_total"))
            .withColumn("total", F.when(F.col("lines") == 1, F.col("any_total")))
            .drop("any_total"))


def parse_model_lines(lines: DataFrame) -> DataFrame:
    """Parse model lines. Adds ``ngram, n, cnt, total, ok``."""
    df = split_stored(lines)
    frac = F.split(F.col("val"), "/", -1)
    two = F.col("has_tab") & (F.size(frac) == 2)
    left, right = F.get(frac, 0), F.get(frac, 1)
    df = (df.withColumn("cnt", F.when(two & left.rlike(INTEGER_TEXT), left.try_cast("bigint")))
            .withColumn("total", F.when(two & right.rlike(INTEGER_TEXT), right.try_cast("bigint"))))
    df = df.withColumn("ok", F.col("cnt").isNotNull() & F.col("total").isNotNull())
    return _with_order(df.withColumnRenamed("key", "ngram").withColumn("key", F.col("ngram")))


def stored_model(count_file_lines: DataFrame) -> DataFrame:
    """Well-formed ``model`` lines: ``rec_id, run_id, ngram, n, cnt, total``."""
    parsed = parse_model_lines(count_file_lines.where(F.col("dir_kind") == MODEL))
    return parsed.where("ok").select("rec_id", "run_id", "ngram", "n", "cnt", "total")


def malformed_model(count_file_lines: DataFrame) -> DataFrame:
    """Malformed ``model`` lines: ``rec_id, run_id, reason`` (``no_tab`` or ``bad_fraction``)."""
    parsed = parse_model_lines(count_file_lines.where(F.col("dir_kind") == MODEL))
    reason = F.when(F.col("has_tab"), "bad_fraction").otherwise("no_tab")
    return parsed.where(~F.col("ok")).select("rec_id", "run_id", reason.alias("reason"))


def line_is_malformed(df: DataFrame) -> F.Column:
    """For any stored line with ``dir_kind``: true iff it does not parse for its kind."""
    kv = F.split(F.col("value"), "\t", 2)
    has_tab = F.instr(F.col("value"), "\t") > 0
    key = strip_control(F.get(kv, 0))
    val = strip_control(F.get(kv, 1))
    frac = F.split(val, "/", -1)
    int_ok = val.rlike(INTEGER_TEXT) & val.try_cast("bigint").isNotNull()
    key_int_ok = key.rlike(INTEGER_TEXT) & key.try_cast("bigint").isNotNull()
    frac_ok = ((F.size(frac) == 2)
               & F.get(frac, 0).rlike(INTEGER_TEXT) & F.get(frac, 0).try_cast("bigint").isNotNull()
               & F.get(frac, 1).rlike(INTEGER_TEXT) & F.get(frac, 1).try_cast("bigint").isNotNull())
    kind = F.col("dir_kind")
    ok = (F.when(kind == COUNT, int_ok)
           .when(kind == TOTALS, key_int_ok & int_ok)
           .when(kind == MODEL, frac_ok)
           .otherwise(F.lit(False)))
    return ~(has_tab & F.coalesce(ok, F.lit(False)))


def trigram_parts(df: DataFrame) -> DataFrame:
    """Add ``prefix`` and ``word`` for stored order-3 n-grams (parts on single spaces)."""
    parts = F.split(F.col("ngram"), " ", -1)
    return (df.withColumn("prefix", F.concat(F.get(parts, 0), F.lit(" "), F.get(parts, 1)))
              .withColumn("word", F.get(parts, 2)))


def stored_trigrams(count_file_lines: DataFrame) -> DataFrame:
    """Well-formed order-3 count lines split into prefix and word.

    Output: ``rec_id, run_id, prefix, word, cnt``.
    """
    return (trigram_parts(stored_counts(count_file_lines).where(F.col("n") == 3))
            .select("rec_id", "run_id", "prefix", "word", "cnt"))
