"""Best-of-group, top-k and global sequence numbers.

All of these avoid collecting a whole group into one task:

* ``best_per_group`` is a ``min`` over an ordering struct: each map task keeps
  one candidate per group before the shuffle.
* ``top_k_per_group`` filters ``row_number() <= k``; Spark plans a partial
  ``WindowGroupLimit`` before the shuffle, so each map task sends at most ``k``
  rows per group.
* ``with_sequence`` numbers a globally sorted frame from per-partition counts,
  the way ``zipWithIndex`` does, without moving rows to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ngramstats.session import reliable_checkpoint


def best_per_group(df: DataFrame, by: Sequence[str], score: str, label: str) -> DataFrame:
    """Per group, the row with the highest ``score``; ties go to the smallest
    ``label`` in byte order. Output: ``by..., label, score``.

    ``bitwise_not`` reverses the order of a 64-bit score without overflow.
    """
    key = F.struct(F.bitwise_not(F.col(score)).alias("s"), F.col(label).alias("l"))
    return (df.groupBy(*by).agg(F.min(key).alias("b"))
            .select(*by, F.col("b.l").alias(label), F.bitwise_not(F.col("b.s")).alias(score)))


def best_overall(df: DataFrame, score: str, label: str) -> DataFrame:
    """Zero or one row: the highest ``score``, ties to the smallest ``label``.

    Planned as a distributed top-1 (``TakeOrderedAndProject``); no candidate
    gives no row, never a null row.
    """
    return df.select(label, score).orderBy(F.col(score).desc(), F.col(label).asc()).limit(1)


def top_k_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered from 1."""
    w = Window.partitionBy(*by).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
              .where(F.col(rank_col) <= k))


def with_sequence(df: DataFrame, order: Sequence[Column], seq_col: str = "seq") -> DataFrame:
    """Sort ``df`` globally and number its rows 1, 2, ... in that order.

    The frame is range-partitioned and sorted, then checkpointed so that the
    per-partition row counts and the rows come from the same materialization.
    Offsets are a running sum over one row per partition, broadcast back; the
    broadcast holds exactly one row per partition, whatever the data size.
    """
    sorted_df = df.orderBy(*order)
    tagged = reliable_checkpoint(
        sorted_df.withColumn("__pid", F.spark_partition_id())
                 .withColumn("__mid", F.monotonically_increasing_id()))
    per_part = tagged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"),
                                           F.min("__mid").alias("__first"))
    offsets = per_part.withColumn(
        "__off", F.sum("__n").over(Window.orderBy("__pid")
                                   .rowsBetween(Window.unboundedPreceding, -1)))
    numbered = tagged.join(F.broadcast(offsets.select("__pid", "__first", "__off")), "__pid")
    seq = F.coalesce(F.col("__off"), F.lit(0)) + (F.col("__mid") - F.col("__first")) + 1
    out_cols = [c for c in df.columns]
    return numbered.select(seq.cast("bigint").alias(seq_col), *out_cols)
