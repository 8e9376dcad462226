"""Joins to a table that is nearly always small, on keys that many rows may share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ngramstats.llm.names import unused_name

#: A table of up to so many rows is sent to every task; beyond, each of its rows is repeated so often, to deal out the rows that match it.
SENT_ROWS, COPIES = 50_000, 32


def join_small(rows: DataFrame, small: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join ``rows`` to the few rows of ``small`` without bringing all rows of one key together.

    ``small`` is counted first, so it should be stored. It has each key once.
    """
    if small.count() <= SENT_ROWS:
        return rows.join(F.broadcast(small), key, how)
    copy = unused_name(rows, "copy")
    copies = small.withColumn(copy, F.explode(F.sequence(F.lit(0), F.lit(COPIES - 1))))
    return rows.withColumn(copy, F.spark_partition_id() % COPIES).join(copies, [key, copy], how).drop(copy)
