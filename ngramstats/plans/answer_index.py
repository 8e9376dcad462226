"""An index of stored counts by two-word prefix, for questions that need one answer.

The index is cut into buckets by a hash of run and prefix, each a folder of its
own, and sorted inside. A question reads one bucket's folder, and of its files
only the row groups whose range of prefixes holds the one asked for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ngramstats.operators.ranking import top_k_per_group
from ngramstats.session import scratch_path
from ngramstats.sinks.text import check_output_paths, write_parquet
from ngramstats.sources import tables
from ngramstats.sources.stored import stored_trigrams

#: Folders of an index. More make each question's share smaller, and the files too.
BUCKETS = 64
ANSWERS = "run_id BIGINT, prefix STRING, word STRING, cnt BIGINT, rank INT"


def _bucket(run_id: Column, prefix: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(run_id.cast("long"), prefix), F.lit(buckets)).cast("int")


def ranked_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run's next words after each prefix, best first: ``run_id, prefix, word, cnt, rank``.

    Of lines that repeat an n-gram the highest count stands.
    """
    words = stored_trigrams(tables.count_file_lines(spark, data_dir)).groupBy("run_id", "prefix", "word").agg(F.max("cnt").alias("cnt"))
    every = 2**31 - 1
    return top_k_per_group(words, ["run_id", "prefix"], [F.col("cnt").desc(), F.col("word").asc()], every)


def store_answer_index(spark: SparkSession, data_dir: str, path: str, buckets: int = BUCKETS) -> None:
    """Store the index of all runs in the place of an earlier one."""
    check_output_paths(spark, [path], [tables.table_path(data_dir, tables.COUNT_FILE_LINES)])
    index = ranked_answers(spark, data_dir).withColumn("bucket", _bucket(F.col("run_id"), F.col("prefix"), buckets))
    # Dealt out by ranges, so that a bucket with a very frequent prefix can be spread over several tasks.
    order = ["bucket", "run_id", "prefix", "rank"]
    sorted_index = index.repartitionByRange(*order).sortWithinPartitions(*order)
    write_parquet(sorted_index.withColumn("buckets", F.lit(buckets)), path, partition_by=("buckets", "bucket"))


def read_answer_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{ANSWERS}, buckets INT, bucket INT").parquet(path)


def answer_from_index(spark: SparkSession, path: str, run_id: int, prefix: str, buckets: int = BUCKETS) -> DataFrame:
    """The best next word after ``prefix`` by one run's counts: zero or one row ``word, cnt``.

    ``buckets`` is the number that the index was stored with.
    """
    own = (F.col("buckets") == buckets) & (F.col("bucket") == _bucket(F.lit(run_id), F.lit(prefix), buckets))
    asked = (F.col("run_id") == run_id) & (F.col("prefix") == prefix) & (F.col("rank") == 1)
    return read_answer_index(spark, path).where(own & asked).select("word", "cnt")


def prefix_answer_index(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Store the index and read it back: ``run_id, prefix, word, cnt, rank``."""
    path = path or scratch_path(spark, "answer-index")
    store_answer_index(spark, data_dir, path)
    return read_answer_index(spark, path).drop("buckets", "bucket")
