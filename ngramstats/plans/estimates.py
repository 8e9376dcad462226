"""Estimates over the n-gram counts: distinct counts, heavy hitters,
count quantiles and a sampled model.

Where an exact distributed aggregate costs no more than a sketch (one
shuffle of the distinct keys that the model computes anyway), the exact value
is returned: it meets any stated error bound. Sketches are used where they
save a shuffle of every distinct key: HyperLogLog for distinct n-grams per
order, frequent items for heavy trigrams, and quantile summaries for the count
distribution.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ngramstats.operators.lines import kept_records, kept_lines, model_lines, physical_lines, tokenized
from ngramstats.operators.ngrams import (
    count_ngrams,
    occurrences,
    totals_from_counts,
    trigram_counts,
    with_fraction,
)
from ngramstats.sources import tables

#: Sketches of frequent items are merged in so many groups before the last step.
SKETCH_GROUPS = 256


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_lines(tables.corpus_lines(spark, data_dir))


def approx_distinct_ngrams(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Distinct n-grams per order estimated with HyperLogLog++ in one pass.

    Each map task builds one sketch per order, so only three sketches per task
    are shuffled. ``rsd`` is the relative standard deviation (1% by default,
    so a 5% bound is five standard deviations). Output: ``n, distinct_est``.
    """
    occ = occurrences(_lines(spark, data_dir))
    return occ.groupBy("n").agg(F.approx_count_distinct("ngram", rsd).cast("double").alias("distinct_est"))


def approx_heavy_trigrams(spark: SparkSession, data_dir: str, phi: float = 0.001) -> DataFrame:
    """Trigrams holding at least ``phi`` of all trigram occurrences, in bounded memory.

    Every task keeps a sketch of the frequent items among its own trigrams, and
    only sketches are shuffled; they are merged in two steps, so that no task
    reads those of all others. A sketch that tracks ``m`` items overstates a
    count by at most ``3.5 * 0.75 / m`` of all occurrences and never
    understates one. ``m`` is set to make that a twentieth of the threshold: no
    frequent trigram is missed, none below 95 % of the threshold is reported,
    and counts are at most 5 % too high. ``phi`` is 0.00006 or more, as Spark
    tracks up to a million items. Output: ``ngram, cnt_est``.
    """
    tracked = math.ceil(3.5 * 0.75 / (0.05 * phi))
    if not 0 < phi <= 1 or tracked > 1_000_000:
        raise ValueError("phi must be between 0.00006 and 1")
    trigrams = occurrences(_lines(spark, data_dir), orders=(3,))
    part = trigrams.groupBy((F.spark_partition_id() % SKETCH_GROUPS).alias("part")).agg(
        F.expr(f"approx_top_k_accumulate(ngram, {tracked})").alias("sketch"), F.count("*").alias("seen"))
    whole = part.groupBy(F.lit(1)).agg(F.expr(f"approx_top_k_combine(sketch, {tracked})").alias("sketch"), F.sum("seen").alias("total"))
    most = min(tracked, math.ceil(1 / (0.95 * phi)))
    return (whole.select("total", F.expr(f"inline(approx_top_k_estimate(sketch, {most}))"))
            .where(F.col("count") >= F.lit(phi * (1 - 1e-12)) * F.col("total"))
            .select(F.col("item").alias("ngram"), F.col("count").cast("double").alias("cnt_est")))


def approx_count_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """The 50th, 90th and 99th percentile of the per-order count distribution.

    Greenwald-Khanna summaries with rank error ``1 / accuracy`` of the number
    of distinct n-grams. Output: ``n, p50, p90, p99``.
    """
    counts = count_ngrams(occurrences(_lines(spark, data_dir)))
    q = F.percentile_approx("cnt", [0.5, 0.9, 0.99], accuracy)
    return (counts.groupBy("n").agg(q.alias("q"))
            .select("n", *[F.get("q", i).cast("bigint").alias(name)
                           for i, name in enumerate(("p50", "p90", "p99"))]))


def approx_distinct_continuations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct next words per prefix.

    A sketch per prefix would hold kilobytes for each of millions of prefixes;
    the distinct (prefix, word) pairs are already the trigram counts, so the
    exact count is one more partial aggregate. Output: ``prefix, distinct_est``.
    """
    tri = trigram_counts(_lines(spark, data_dir))
    return tri.groupBy("prefix").agg(F.count(F.lit(1)).cast("double").alias("distinct_est"))


def sampled_ngram_model(spark: SparkSession, data_dir: str, rate: float = 0.1, seed: int = 42) -> DataFrame:
    """The model estimated from a Bernoulli sample of line records.

    A record is in the sample when a seeded hash of its ``line_id`` falls
    below ``rate``, so the sample is reproducible, keeps a record's lines
    together and is chosen before any shuffle of text. Counts and totals are
    scaled by ``1 / rate``; shares are the sampled ratios.
    Output: ``n, ngram, cnt, cnt_est, total_est, share``.
    """
    if not 0.0 < rate <= 1.0:
        raise ValueError("rate must be in (0, 1]")
    cl = tables.corpus_lines(spark, data_dir)
    u = (F.xxhash64(F.col("line_id"), F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1))
         / F.lit(float(1 << 53)))
    sampled = cl.where(u < F.lit(rate))
    lines = kept_lines(tokenized(physical_lines(kept_records(sampled, ("value",)))))
    counts = count_ngrams(occurrences(lines))
    totals = F.broadcast(totals_from_counts(counts))
    model = with_fraction(counts.join(totals, "n"))
    return model.select("n", "ngram", "cnt", (F.col("cnt") / rate).alias("cnt_est"),
                        (F.col("total") / rate).alias("total_est"),
                        (F.col("cnt") / F.col("total")).alias("share"))
