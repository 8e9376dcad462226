"""From delivered line records to deduplicated physical lines and tokens.

``corpus_lines`` may hold several records per ``line_id`` (redeliveries). The
kept record is the one read last; among those read at the same instant, the
smallest value wins (a null value loses to any text). The choice is a single
``min`` over a struct whose first fields encode that order, so it is computed
with map-side partial aggregation and one shuffle on ``line_id``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ngramstats.functions.text import squeezed_form as line_form_of, split_lines

RECORD_COLUMNS = ("file_id", "line_no", "value", "written_at", "read_at")
#: A task gets about this many bytes of text, as its distinct n-grams take some forty times as much memory.
TASK_BYTES = 8 << 20


def kept_records(corpus_lines: DataFrame, columns: Sequence[str] = RECORD_COLUMNS) -> DataFrame:
    """One row per ``line_id``: the kept record's ``columns`` (``value`` always).

    Output: ``line_id`` and the requested record columns in their table order.
    Only the requested columns ride through the aggregate, so a job that needs
    just the text does not shuffle or sort the other fields.
    """
    wanted = [c for c in RECORD_COLUMNS if c != "value" and c in set(columns)]
    order_key = F.struct(
        F.bitwise_not(F.unix_micros("read_at")).alias("later_first"),
        F.col("value").isNull().alias("null_last"),
        F.col("value").alias("value"),
        *[F.col(c) for c in wanted],
    )
    out = [c for c in RECORD_COLUMNS if c == "value" or c in wanted]
    return (corpus_lines
            .groupBy("line_id")
            .agg(F.min(order_key).alias("k"))
            .select("line_id", *[F.col(f"k.{c}").alias(c) for c in out]))


def physical_lines(records: DataFrame, *keep: str) -> DataFrame:
    """Explode each record into its physical lines.

    Output: ``line_id, line_idx`` (1-based), the ``keep`` columns and ``line``.
    A null or empty value gives no row.
    """
    return (records
            .select("line_id", *keep, F.posexplode(split_lines("value")).alias("p0", "line"))
            .select("line_id", (F.col("p0") + 1).cast("int").alias("line_idx"), *keep, "line"))


def tokenized(lines: DataFrame) -> DataFrame:
    """Add ``form STRING`` (tokens joined by single spaces), ``tokens
    ARRAY<STRING>`` and ``n_tokens INT`` to a lines frame.

    The form comes out of a generator, past which no filter or projection
    moves, so each line is searched for words once.
    """
    return (lines
            .select("*", F.explode(F.array(line_form_of("line"))).alias("form"))
            .withColumn("tokens", F.when(F.col("form") == "", F.array().cast("array<string>"))
                        .otherwise(F.split("form", " ", -1)))
            .withColumn("n_tokens", F.size("tokens").cast("int")))


def kept_lines(tokens_df: DataFrame, min_tokens: int = 3) -> DataFrame:
    """Lines with at least ``min_tokens`` tokens: the only ones the model counts."""
    return tokens_df.where(F.col("n_tokens") >= min_tokens)


def text_tasks(texts: DataFrame, column: str = "value") -> int:
    """Into how many tasks to deal out ``texts``, so that the memory of one does not grow with the corpus."""
    size = texts.agg(F.sum(F.octet_length(column))).first()[0] or 0
    return size // TASK_BYTES + 1


def corpus_tokens(corpus_lines: DataFrame, *keep: str) -> DataFrame:
    """Deduplicate, split into lines and tokenize in one step.

    The records of a line meet in the task that splits it, so the text moves once.
    Output: ``line_id, line_idx``, the ``keep`` columns, ``line, tokens, n_tokens``.
    """
    records = kept_records(corpus_lines.repartition(text_tasks(corpus_lines), "line_id"), ("value", *keep))
    return tokenized(physical_lines(records, *keep))


def model_lines(corpus_lines: DataFrame, *keep: str) -> DataFrame:
    """The kept, tokenized lines (three tokens or more) that feed the model."""
    return kept_lines(corpus_tokens(corpus_lines, *keep))
