"""N-gram counts for each file or hour, made where the text is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ngramstats.operators import lines as line_operators
from ngramstats.operators.lines import kept_lines, physical_lines, tokenized
from ngramstats.operators.ngrams import count_ngrams, occurrences


def count_by_group(records: DataFrame, by: str, texts: DataFrame) -> DataFrame:
    """Occurrences per distinct n-gram for each value of ``by``: ``by, n, ngram, cnt``.

    ``records`` has ``line_id``, ``value`` and ``by``. A text takes a fraction
    of the space of its n-grams, so records move to the others of their group
    and the n-grams are counted there. Groups with more text than one task
    should get are dealt out evenly, and their n-grams move instead.
    ``texts`` has the same groups and tells how much text they have, at least.
    """
    limit, group = line_operators.TASK_BYTES, F.xxhash64(by)
    sizes = texts.groupBy(by).agg(F.sum(F.octet_length("value")).alias("size"))
    size, large = sizes.agg(F.sum("size"), F.collect_list(F.when(F.col("size") > limit, group))).first()
    tasks = (size or 0) // limit + 1

    def counts(dealt: DataFrame) -> DataFrame:
        return count_ngrams(occurrences(kept_lines(tokenized(physical_lines(dealt, by))), keep=(by,)), [by])

    if not large:
        return counts(records.repartition(2 * tasks, by))
    is_large = group.isin(large)
    return counts(records.where(~is_large).repartition(2 * tasks, by)).union(counts(records.where(is_large).repartition(tasks)))
