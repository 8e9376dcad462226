"""The model pipeline's single steps, each runnable on its own over the corpus.

Useful for inspecting one stage of the model: the n-grams of one order, the
recomputed order of every counted n-gram, the join with the totals, the
formatted fractions, the byte-ordered counts, the next-word steps, and
round trips through the text sink and readers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ngramstats.functions.text import format_fraction as fraction_text
from ngramstats.functions.text import ngram_order as order_of
from ngramstats.operators.lines import model_lines
from ngramstats.operators.ngrams import (
    attach_totals as join_totals,
    count_ngrams,
    occurrences,
    totals_from_counts,
    trigram_counts,
)
from ngramstats.operators.ranking import best_overall, with_sequence
from ngramstats.plans.corpus import ingested_lines
from ngramstats.session import reliable_checkpoint, scratch_path
from ngramstats.sinks.text import write_sorted_kv_text, write_text
from ngramstats.sources import tables
from ngramstats.sources.text_files import scan_count_table, scan_text_lines

DEFAULT_PREFIX = "of the"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_lines(tables.corpus_lines(spark, data_dir))


def _order(spark: SparkSession, data_dir: str, n: int) -> DataFrame:
    occ = occurrences(_lines(spark, data_dir), orders=(n,), keep=("line_id", "line_idx"))
    return occ.select("line_id", "line_idx", "pos", "ngram")


def unigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token of a kept line: ``line_id, line_idx, pos, ngram``."""
    return _order(spark, data_dir, 1)


def bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every adjacent pair of a kept line: ``line_id, line_idx, pos, ngram``."""
    return _order(spark, data_dir, 2)


def trigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every adjacent triple of a kept line: ``line_id, line_idx, pos, ngram``."""
    return _order(spark, data_dir, 3)


def ngram_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every counted n-gram with its order recomputed from its text: ``ngram, n``."""
    counts = count_ngrams(occurrences(_lines(spark, data_dir)))
    return counts.select("ngram", order_of("ngram").alias("n"))


def attach_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts joined with their order's total: ``n, ngram, cnt, total``."""
    lines = _lines(spark, data_dir)
    counts = count_ngrams(occurrences(lines))
    return join_totals(counts, totals_from_counts(counts)) \
        .select("n", "ngram", "cnt", "total")


def format_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each n-gram's unreduced ``cnt/total`` text: ``ngram, fraction``."""
    return attach_totals(spark, data_dir).select("ngram", fraction_text("cnt", "total").alias("fraction"))


def sort_by_ngram(spark: SparkSession, data_dir: str) -> DataFrame:
    """All counts numbered in n-gram byte order: ``seq, ngram, cnt``."""
    counts = count_ngrams(occurrences(_lines(spark, data_dir))).select("ngram", "cnt")
    return with_sequence(counts, [F.col("ngram").asc()])


def filter_prefix(spark: SparkSession, data_dir: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Corpus trigrams whose first two words are ``prefix``: ``ngram, cnt``."""
    tri = trigram_counts(_lines(spark, data_dir)).where(F.col("prefix") == F.lit(prefix))
    return tri.select(F.concat_ws(" ", "prefix", "word").alias("ngram"), "cnt")


def project_continuation(spark: SparkSession, data_dir: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """The next words after ``prefix`` with their counts: ``word, cnt``."""
    tri = trigram_counts(_lines(spark, data_dir)).where(F.col("prefix") == F.lit(prefix))
    return tri.select("word", "cnt")


def top_continuation(spark: SparkSession, data_dir: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """The most frequent next word after ``prefix``: zero or one row ``word, cnt``."""
    return best_overall(project_continuation(spark, data_dir, prefix), "cnt", "word")


def text_lines_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus's physical lines written as plain text and scanned back: ``line``.

    Exercises the text sink and the line reader on the whole corpus; every
    line must come back once, unchanged.
    """
    path = scratch_path(spark, "text-lines")
    write_text(ingested_lines(spark, data_dir).select(F.col("line").alias("value")), path)
    return scan_text_lines(spark, path)


def count_text_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus counts stored as ``ngram<TAB>cnt`` text and parsed back: ``ngram, n, cnt``.

    The folder is written twice, the second time over the first, so the
    result also shows that a rerun replaces earlier output instead of adding
    to it. The corpus is counted once, for both.
    """
    path = scratch_path(spark, "count-text")
    counts = reliable_checkpoint(count_ngrams(occurrences(_lines(spark, data_dir))))
    inputs = [tables.table_path(data_dir, tables.CORPUS_LINES)]
    write_sorted_kv_text(counts, "ngram", "cnt", path, inputs)
    write_sorted_kv_text(counts, "ngram", "cnt", path, inputs)
    return scan_count_table(spark, path)
