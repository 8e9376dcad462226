"""Ranking operators against plain Python on small frames spread over many partitions."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from ngramstats.operators.ranking import best_per_group, top_k_per_group, with_sequence


def _frame(spark, rows, parts=7):
    return spark.createDataFrame(rows, "g STRING, w STRING, c BIGINT").repartition(parts)


def _rows(seed=3, n=400):
    rnd = random.Random(seed)
    # One group holds about a third of the rows, to mimic a hot key.
    return [("hot" if i % 3 == 0 else f"g{rnd.randint(0, 20)}", f"w{rnd.randint(0, 60)}", rnd.randint(1, 9))
            for i in range(n)]


def test_sequence_numbers_follow_the_global_order(spark):
    rows = _rows()
    got = [(r["seq"], r["g"], r["w"], r["c"]) for r in
           with_sequence(_frame(spark, rows), [F.col("c").desc(), F.col("w"), F.col("g")]).collect()]
    ordered = sorted(rows, key=lambda r: (-r[2], r[1], r[0]))
    assert sorted(got) == [(i + 1, *r) for i, r in enumerate(ordered)]


def test_best_per_group_ties_to_smallest_label(spark):
    rows = _rows(seed=5)
    got = {(r["g"], r["w"], r["c"]) for r in best_per_group(_frame(spark, rows), ["g"], "c", "w").collect()}
    want = {}
    for g, w, c in rows:
        cur = want.get(g)
        if cur is None or c > cur[1] or (c == cur[1] and w < cur[0]):
            want[g] = (w, c)
    assert got == {(g, w, c) for g, (w, c) in want.items()}


def test_top_k_per_group(spark):
    rows = _rows(seed=9)
    got = sorted((r["g"], r["rank"], r["w"], r["c"]) for r in
                 top_k_per_group(_frame(spark, rows), ["g"], [F.col("c").desc(), F.col("w"), F.col("g")], 3).collect())
    want = []
    for g in {r[0] for r in rows}:
        grp = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[2], r[1]))[:3]
        want += [(g, i + 1, r[1], r[2]) for i, r in enumerate(grp)]
    assert got == sorted(want)
