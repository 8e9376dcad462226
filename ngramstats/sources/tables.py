"""Readers for the service's Parquet tables.

Each table is one Parquet dataset ``<data_dir>/<name>.parquet``. Only the
columns a job selects are read (Catalyst prunes the scan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CORPUS_LINES = "corpus_lines"
CORPUS_FILES = "corpus_files"
MODEL_RUNS = "model_runs"
COUNT_FILE_LINES = "count_file_lines"
PREFIX_REQUESTS = "prefix_requests"
DOCUMENTS = "documents"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def corpus_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CORPUS_LINES)


def corpus_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CORPUS_FILES)


def model_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, MODEL_RUNS)


def count_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, COUNT_FILE_LINES)


def prefix_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PREFIX_REQUESTS)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, DOCUMENTS)
