"""Connected components of a link table, computed with joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ngramstats.session import reliable_checkpoint


def _to_smallest_neighbour(links: DataFrame, larger_only: bool) -> DataFrame:
    """Relink neighbours to the smallest one seen from each node.

    With ``larger_only``, every node links its larger neighbours to its
    smallest neighbour (or itself); else it links its smaller ones and itself.
    """
    if larger_only:
        links = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    moved = links.join(least, "a")
    if larger_only:
        return moved.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    both = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
        least.select("a", F.col("least").alias("b")))
    return both.filter("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Give every linked node the smallest node it can reach.

    ``links`` holds two long columns, one link a row in either direction. The
    result has ``node`` and ``component_id`` for all nodes but each
    component's smallest. Links are redrawn towards the smallest neighbour
    until all of a component hang on its smallest node, which takes a number
    of passes that grows with the logarithm of the longest path. Each pass is
    a few aggregates and joins over the links; null ends and self-links are
    ignored.
    """
    a, b = links.columns[:2]
    links = links.filter(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    before = None
    while True:
        links = reliable_checkpoint(_to_smallest_neighbour(_to_smallest_neighbour(links, True), False))
        now = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component_id"))
        before = now
