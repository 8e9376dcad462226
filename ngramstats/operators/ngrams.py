"""N-gram generation, counting, per-order totals and the frequency model.

A kept line of ``L`` tokens yields ``L - n + 1`` n-grams of order ``n``. They
overlap, keep duplicates, have no padding and never cross lines. All orders
come from one generator pass over the token array, so a line is read once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ngramstats.functions.text import format_fraction

ORDERS = (1, 2, 3)


def occurrences(lines: DataFrame, orders: Sequence[int] = ORDERS, keep: Sequence[str] = ()) -> DataFrame:
    """Every n-gram occurrence of the requested orders.

    ``lines`` needs ``tokens`` (see ``tokenized``) and should already hold only
    kept lines. Output: the ``keep`` columns, ``n INT``, ``pos INT`` (1-based
    position of the first token) and ``ngram STRING``.

    Each token becomes one row with the tokens that follow it, and this row
    gives the n-grams of all orders, so the work is linear in the line length
    and no output row carries the whole token array.
    """
    orders = tuple(sorted(set(orders)))
    words = [f"word{i}" for i in range(orders[-1])]
    following = [F.slice("tokens", i + 1, F.size("tokens")).alias(w) for i, w in enumerate(words)]
    places = (lines.select(*keep, F.posexplode(F.arrays_zip(*following)).alias("p0", "words"))
              .select(*keep, (F.col("p0") + 1).cast("int").alias("pos"), "words.*"))
    ngrams = []  # null where the line ends before
    for n in orders:
        ngrams += [F.lit(n), F.concat(*[x for w in words[:n] for x in (F.lit(" "), F.col(w))][1:])]
    return (places.select(*keep, "pos", F.stack(F.lit(len(orders)), *ngrams).alias("n", "ngram")).where(F.col("ngram").isNotNull())
            .select(*keep, "n", "pos", "ngram"))


def count_ngrams(occ: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Occurrences per distinct n-gram (optionally per group).

    Output: ``by..., n INT, ngram STRING, cnt BIGINT``. The aggregate is
    hash-based with a map-side partial step, so frequent n-grams are combined
    before the shuffle instead of piling up in one task.
    """
    return occ.groupBy(*by, "n", "ngram").agg(F.count(F.lit(1)).alias("cnt"))


def totals_from_lines(lines: DataFrame, by: Sequence[str] = (), orders: Sequence[int] = ORDERS) -> DataFrame:
    """Per-order occurrence totals computed from line lengths.

    A kept line of ``L`` tokens adds ``L - n + 1`` to order ``n``, so
    ``total(n) = sum(L) - (n - 1) * kept_lines``. This aggregates lines, not
    n-grams. Output: ``by..., n INT, total BIGINT``; no rows without lines.
    """
    sums = lines.groupBy(*by).agg(F.sum("n_tokens").cast("bigint").alias("s"),
                                  F.count(F.lit(1)).alias("k"))
    ns = F.explode(F.array(*[F.lit(n).cast("int") for n in sorted(set(orders))])).alias("n")
    return (sums.where(F.col("k") > 0).select(*by, "s", "k", ns)
            .select(*by, "n", (F.col("s") - (F.col("n") - 1) * F.col("k")).alias("total")))


def totals_from_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per-order totals as the sum of counts (``by..., n, total``)."""
    return counts.groupBy(*by, "n").agg(F.sum("cnt").cast("bigint").alias("total"))


def attach_totals(counts: DataFrame, totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Give every count the total of its order (and group).

    Without groups the totals have at most one row per order (three rows), so
    they are broadcast; with groups the join is left to adaptive execution,
    which broadcasts only after measuring the totals' real size.
    """
    right = F.broadcast(totals) if not by else totals
    keys = [*by, "n"]
    return counts.join(right, keys, "inner")


def with_fraction(df: DataFrame) -> DataFrame:
    """Add ``fraction STRING``: the unreduced text ``cnt/total``."""
    return df.withColumn("fraction", format_fraction("cnt", "total"))


def ngram_model(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Counts, per-order totals and fractions from kept, tokenized lines.

    The totals are summed from the counts themselves: both read the same
    shuffle of partial counts (Spark reuses the exchange), so the text is
    tokenized once. Output: ``by..., n, ngram, cnt, total, fraction``.
    """
    counts = count_ngrams(occurrences(lines, keep=by), by)
    totals = totals_from_counts(counts, by)
    return with_fraction(attach_totals(counts, totals, by)).select(
        *by, "n", "ngram", "cnt", "total", "fraction")


def split_trigram(df: DataFrame, ngram: str = "ngram") -> DataFrame:
    """Add ``prefix`` (first two words) and ``word`` (third) to corpus trigrams."""
    return (df.withColumn("prefix", F.substring_index(F.col(ngram), " ", 2))
              .withColumn("word", F.substring_index(F.col(ngram), " ", -1)))


def trigram_counts(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Order-3 counts with ``prefix`` and ``word`` split out: ``by..., prefix, word, cnt``.

    Counting is keyed on the trigram string; prefix and word are derived from
    the distinct trigrams afterwards, and filters on them still move below the
    aggregate.
    """
    counts = count_ngrams(occurrences(lines, orders=(3,), keep=by), by)
    return split_trigram(counts).select(*by, "prefix", "word", "cnt")
