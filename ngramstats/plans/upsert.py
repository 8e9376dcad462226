"""Changes to stored counts that spare a recount: new lines added, withdrawn files taken out."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ngramstats.functions.times import utc_instant
from ngramstats.operators.lines import kept_lines, kept_records, model_lines, physical_lines, tokenized
from ngramstats.operators.ngrams import count_ngrams, occurrences
from ngramstats.plans.stored import _one_run
from ngramstats.session import stored
from ngramstats.sinks.text import check_output_paths, kv_lines, write_parquet, write_text
from ngramstats.sources import tables
from ngramstats.sources.stored import run_counts

UTC = dt.timezone.utc
#: The hashes of up to so many withdrawn n-grams are sent to the stored counts.
SENT_NGRAMS = 4_000_000
DEFAULT_CUTOFF = dt.datetime(2026, 12, 1, tzinfo=UTC)


def upsert_counts_with_new_lines(spark: SparkSession, data_dir: str, run_id: int | None = None,
                                 cutoff: dt.datetime | str = DEFAULT_CUTOFF) -> DataFrame:
    """One run's stored counts plus the counts of lines written at or after ``cutoff``.

    Only the new lines are tokenized and counted; the old counts are read
    back as stored. N-grams match exactly as stored. Running it again with the
    same cutoff and stored counts gives the same rows. Output: ``ngram, n, cnt``.
    """
    old = run_counts(_one_run(spark, data_dir, tables.count_file_lines(spark, data_dir), run_id)) \
        .select("ngram", F.col("n").alias("n_old"), F.col("cnt").alias("cnt_old"))
    lines = model_lines(tables.corpus_lines(spark, data_dir), "written_at") \
        .where(F.col("written_at") >= utc_instant(cutoff))
    new = count_ngrams(occurrences(lines)).select("ngram", F.col("n").alias("n_new"),
                                                  F.col("cnt").alias("cnt_new"))
    j = old.join(new, "ngram", "full_outer")
    return j.select("ngram", F.coalesce("n_old", "n_new").alias("n"),
                    (F.coalesce("cnt_old", F.lit(0)) + F.coalesce("cnt_new", F.lit(0))).alias("cnt"))


def store_upserted_counts(spark: SparkSession, data_dir: str, count_dir: str, run_id: int | None = None,
                          cutoff: dt.datetime | str = DEFAULT_CUTOFF) -> None:
    """Replace the run's count output with the updated counts once they are written in full."""
    check_output_paths(spark, [count_dir], [tables.table_path(data_dir, tables.COUNT_FILE_LINES)])
    updated = upsert_counts_with_new_lines(spark, data_dir, run_id, cutoff)
    write_text(kv_lines(updated.orderBy("ngram"), "ngram", "cnt"), count_dir)


def counts_without_unregistered_files(spark: SparkSession, data_dir: str, counts: DataFrame) -> DataFrame:
    """Stored corpus counts less those of lines whose file is not in the registry.

    ``counts`` has ``n, ngram, cnt``, and ``removed`` if it is the result of an
    earlier withdrawal. What that took out is taken into account, so running
    this again changes nothing. Output: ``n, ngram, cnt, removed``, for
    n-grams that still occur. Only the withdrawn lines are read in full.
    Their counts are stored at once, and the other n-grams stay where they are.
    """
    files = tables.corpus_files(spark, data_dir).select("file_id")
    records = kept_records(tables.corpus_lines(spark, data_dir), ("value", "file_id")).join(files, "file_id", "left_anti")
    gone = count_ngrams(occurrences(kept_lines(tokenized(physical_lines(records))))).select("n", "ngram", F.col("cnt").alias("gone"))
    gone = stored(gone, "withdrawn-counts")
    before = F.coalesce("removed", F.lit(0)) if "removed" in counts.columns else F.lit(0)
    counts = counts.select("n", "ngram", (F.col("cnt") + before).alias("cnt"))
    removed = F.coalesce("gone", F.lit(0)).cast("long")

    def reduced(some: DataFrame) -> DataFrame:
        return some.join(gone, ["n", "ngram"], "left").select("n", "ngram", (F.col("cnt") - removed).alias("cnt"), removed.alias("removed"))

    if gone.count() > SENT_NGRAMS:
        return reduced(counts).where(F.col("cnt") > 0)
    # Only n-grams that may have lost something move to what they lost.
    hashed = F.xxhash64("ngram")
    withdrawn = F.broadcast(gone.select(hashed.alias("hash")).distinct())
    touched = counts.join(withdrawn, hashed == withdrawn["hash"], "left_semi")
    others = counts.join(withdrawn, hashed == withdrawn["hash"], "left_anti")
    return others.withColumn("removed", F.lit(0).cast("long")).union(reduced(touched)).where(F.col("cnt") > 0)


def withdraw_unregistered_files(spark: SparkSession, data_dir: str, counts_path: str) -> None:
    """Put the reduced counts in the place of those stored as Parquet in ``counts_path``, once they are complete."""
    check_output_paths(spark, [counts_path], [tables.table_path(data_dir, t) for t in (tables.CORPUS_LINES, tables.CORPUS_FILES)])
    write_parquet(counts_without_unregistered_files(spark, data_dir, spark.read.parquet(counts_path)), counts_path)
