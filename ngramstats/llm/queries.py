"""Jobs that apply the operators to whole tables.

Each takes a session and the folder that holds ``<table>.parquet``, and
returns one row for each document, page or neighbour found.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ngramstats.llm import disclosure, jaccard_join, licences, mixture, nearest_vectors, quality_outliers, repeated_passages, toxicity, unigram, web_archive
from ngramstats.session import scratch_path
from ngramstats.sources.tables import documents, read_table


def private_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document has personal data or words that disclose it, as ``kind:start:end`` lists, with counts by kind."""
    found = disclosure.find_disclosures(documents(spark, data_dir))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    base = F.filter("spans", lambda s: s["kind"] != "term")
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in disclosure.FORMS]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return jaccard_join.similar_groups(documents(spark, data_dir), percent=90, words=3)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's number of unigram tokens."""
    return unigram.token_counts(documents(spark, data_dir))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every row whose ``vec_id`` is a multiple of 50."""
    return nearest_vectors.nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's unigram token ids, and the digest of the text that they give back."""
    decoded = unigram.decode_tokens(unigram.encode_texts(documents(spark, data_dir)))
    return decoded.select("doc_id", "token_ids", "n_tokens", F.sha2("text", 256).alias("text_sha256"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix with source weights 1, 2, 3 in turn takes."""
    mixed = mixture.mix_sources(documents(spark, data_dir), weights=(1, 2, 3))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality statistics of each document, and whether it is kept."""
    return quality_outliers.judge_quality(documents(spark, data_dir)).drop("row")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a new archive, rebuild every record from it and say what it is."""
    folder = scratch_path(spark, "web-archive")
    web_archive.write_archive(read_table(spark, data_dir, "pages"), folder)
    return web_archive.read_archive(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", F.sha2("record", 256).alias("record_sha256"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model that has seen no labels of the held-out fifth."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = documents(spark, data_dir)
    model = toxicity.train(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "sentences")


def unique_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without runs of 13 words that an earlier document has."""
    kept = repeated_passages.remove_repeated_passages(documents(spark, data_dir), window=13)
    removed = F.aggregate("removed", F.lit(0), lambda n, s: n + s["end"] - s["start"]).cast("long")
    return kept.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("text", 256).alias("kept_sha256"))


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which licence phrases and notices each document has, and how much of the best one."""
    found = licences.find_licences(documents(spark, data_dir))
    places = F.filter("places", lambda p: p["phrase"])
    starts = F.transform(places, lambda p: p["start"].cast("long"))

    def labels(of):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(of, lambda p: p["label"]))), ",")

    return found.select(
        "doc_id", "n_words", F.size(places).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(places).alias("base_labels"), labels(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p["share"])), F.lit(0.0)).alias("score"))
