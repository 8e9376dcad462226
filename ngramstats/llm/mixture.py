"""Mix sources to target weights by hash thresholds.

Which documents a source gives is decided by a hash of the document: all below
the source's threshold are taken once more than the others. The thresholds
come from histograms. Sizes are summed by source and hash bucket, the bucket in
which a source's budget runs out is found, and only that bucket is divided
again, until single hashes are left. No documents are sorted, and every run
agrees.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ngramstats.llm.names import unused_name
from ngramstats.session import reliable_checkpoint

#: Bits of the hash that each histogram resolves. The last one has few documents left, so it can tell all hashes apart.
LEVELS = (12, 12, 36)
#: No document is taken more often than this.
MOST_REPEATS = 3

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """``source``, ``source_size`` and ``target`` for a table of ``source`` and ``size``.

    Sources in code point order, null last, have the weights in turn and share
    the total by them. A target stops at ``MOST_REPEATS`` times its source's
    size, and what that leaves over is shared again by weight. So the targets
    of all sources below their limit stand in one ratio to their weights, and
    the limited ones are those for which that ratio would go beyond the limit;
    running sums over the sources, ordered by limit per weight, find it. One
    task orders the sources, which suits some millions of them.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (turn % len(weights) + 1).cast("int"))
    by_limit = Window.orderBy(F.col("source_size") / F.col("weight"), "turn")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    limit = F.col("source_size").cast("double") * MOST_REPEATS
    rest = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    return (sources.withColumns({"turn": turn, "weight": weight, "limit": limit})
            .withColumn("ratio", rest / F.sum("weight").over(onwards))
            .withColumn("free", F.col("ratio") * F.col("weight") <= F.col("limit"))
            .withColumn("ratio", F.min(F.when(F.col("free"), F.struct(F.col("source_size") / F.col("weight"), "turn", "ratio"))).over(everything)["ratio"])
            .select("source", "source_size", F.least("limit", F.coalesce(F.col("ratio") * F.col("weight"), "limit")).alias("target")))


def _top(level: int) -> Column:
    """The bits of ``hash`` that the levels up to the given one resolve."""
    return F.shiftrightunsigned("hash", 64 - sum(LEVELS[:level + 1]))


def _bucket(level: int) -> Column:
    """The bits of ``hash`` that the given level resolves."""
    return _top(level).bitwiseAND(F.lit((1 << LEVELS[level]) - 1))


def _thresholds(sized: DataFrame, budgets: DataFrame) -> DataFrame:
    """For each source ``of`` the largest ``threshold`` whose documents stay within its ``budget``.

    ``gap`` is what they leave of the budget, and ``next`` the size at the threshold itself.
    """
    found = budgets.select(F.col("source").alias("of"), F.col("budget").alias("gap"), F.lit(0).cast("long").alias("threshold"))
    rows = sized
    for level, bits in enumerate(LEVELS):
        running = Window.partitionBy("of").orderBy("bucket")
        sums = (rows.groupBy("source", _bucket(level).alias("bucket")).agg(F.sum("size").alias("size"))
                .join(found, F.col("source").eqNullSafe(F.col("of")))
                .withColumn("before", F.sum("size").over(running) - F.col("size")))
        edge = F.min(F.when(F.col("before") + F.col("size") > F.col("gap"), F.struct("bucket", "before", "size")))
        # Where no bucket goes beyond the budget, all of them are below the threshold.
        found = reliable_checkpoint(sums.groupBy("of", "threshold", "gap").agg(edge.alias("edge")).select(
            "of", (F.col("gap") - F.coalesce("edge.before", F.lit(0))).alias("gap"), F.col("edge.size").alias("next"),
            (F.col("threshold") * (1 << bits) + F.coalesce("edge.bucket", F.lit((1 << bits) - 1))).alias("threshold")))
        rows = sized.join(found.select("of", "threshold"), F.col("source").eqNullSafe(F.col("of")) & (_top(level) == F.col("threshold"))).select(*sized.columns)
    return found


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """How often the mix takes each document, so that sources come near their targets.

    Returns a row for each row: ``doc_id``, ``source``, ``size`` (words; a null
    text has none), ``source_size``, ``target`` and ``repeats`` from 0 to 3.
    Rows with one ``doc_id`` and source in common stand or fall together; a
    null source is a source, a null ``doc_id`` an id. Other columns are not
    looked at.
    """
    sized = reliable_checkpoint(documents.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"), F.xxhash64("doc_id").alias("hash")))
    targets = source_targets(sized, weights)
    every = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = reliable_checkpoint(targets.withColumn("every", every).withColumn("budget", F.col("target") - F.col("every") * F.col("source_size")))
    place = _top(len(LEVELS) - 1)
    own = F.col("source").eqNullSafe(F.col("of"))
    first = _thresholds(sized.filter("size > 0"), targets.filter("budget > 0").select("source", "budget"))
    # The document at the threshold can be much larger than the gap; smaller ones behind it fill that up.
    smaller = sized.filter("size > 0").join(first, own & (place > F.col("threshold")) & (F.col("size") <= F.col("gap"))).select(*sized.columns)
    second = _thresholds(smaller, first.select(F.col("of").alias("source"), F.col("gap").alias("budget"))).select(
        F.col("of").alias("again"), (F.col("threshold") + F.when(2 * F.col("gap") > F.col("next"), 1).otherwise(0)).alias("second"))
    limits = (targets.join(first, own, "left").join(second, F.col("of").eqNullSafe(F.col("again")) & F.col("threshold").isNotNull(), "left")
              .select(F.col("source").alias("of"), "source_size", "target", "every", "threshold", "gap", "second"))
    taken = (place < F.col("threshold")) | ((place > F.col("threshold")) & (F.col("size") <= F.col("gap")) & (place < F.col("second")))
    return sized.join(limits, own).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("every") + F.when(taken, 1).otherwise(0)).cast("int").alias("repeats"))


def take_mix(documents: DataFrame, weights: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """The documents that the mix takes, with all columns, each as often as it is taken.

    Documents without words are taken as often as others below the same threshold.
    """
    of, copies = unused_name(documents, "of"), unused_name(documents, "copies")
    often = mix_sources(documents, weights).select(F.struct("doc_id", "source").alias(of), F.array_repeat(F.lit(True), F.col("repeats")).alias(copies))
    taken = documents.join(often.dropDuplicates([of]), F.struct("doc_id", "source").eqNullSafe(F.col(of)))
    return taken.withColumn(copies, F.explode(copies)).select(*(F.col(f"`{c}`") for c in documents.columns))
