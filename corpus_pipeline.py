"""Turn a table of raw documents into token ids for training a language model.

The stages run one after the other on whatever their predecessor kept. Each
result is stored as Parquet below the shared checkpoint folder and read again,
so a lost executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ngramstats.llm import disclosure, jaccard_join, mixture, quality_outliers, unigram
from ngramstats.session import scratch_path
from ngramstats.sources.tables import documents


def keep_usual_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules or lie far from their source's usual statistics."""
    return quality_outliers.keep_usual(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return jaccard_join.keep_one_of_each_group(docs, percent=80, words=5)


def remove_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and the words that disclose it."""
    return disclosure.sanitise(docs)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents as often as their source's weight asks for."""
    return mixture.take_mix(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn texts into token ids."""
    return unigram.encode_texts(docs)


STAGES = [
    ("quality rules", keep_usual_quality),
    ("similar documents", keep_one_of_similar),
    ("personal data", remove_private_data),
    ("source mix", mix_by_source),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the last one's result."""
    docs = documents(spark, sf_dir)
    folder = scratch_path(spark, "pipeline")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
