"""Odd stored lines and streams whose last batch leaves nothing."""

from __future__ import annotations

from ngramstats.functions import is_two_word_prefix, parse_int64, strip_control
from ngramstats.functions.text import ngram_order, normalize_text
from ngramstats.plans import stored
from tables import write_tables


def test_patterns_end_at_the_end_of_the_text(spark):
    df = spark.createDataFrame([("of the\n",), ("of the",)], "p string")
    assert [r[0] for r in df.select(is_two_word_prefix("p")).collect()] == [False, True]
    df = spark.createDataFrame([("a b  ",)], "p string")
    assert df.select(strip_control("p")).first()[0] == "a b  "
    assert spark.createDataFrame([("12 ",)], "p string").select(parse_int64("p")).first()[0] is None


def test_orders_beyond_int_do_not_end_the_query(spark, tmp_dir):
    rows = [("count", "a b c\t2"), ("totals", "3\t2"), ("totals", "99999999999\t5")]
    folder = write_tables(tmp_dir, count_file_lines=[
        {"rec_id": i, "run_id": 1, "dir_kind": kind, "part_file": "part-r-00000", "line_no": i, "value": value}
        for i, (kind, value) in enumerate(rows, 1)])
    found = {r.n: r.stored_total for r in stored.stored_totals_check(spark, folder).collect()}
    assert found[3] == 2


def test_normalized_text_by_hand(spark):
    lines = ["İstanbul", "é", " Two  BLANKS, inside ", "@@ -- !", "a\tB c", "", None]
    table = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, line string")
    found = [r.norm for r in table.select("i", normalize_text("line").alias("norm")).orderBy("i").collect()]
    assert found == ["stanbul", "", "two  blanks  inside", "", "a b c", "", None]


def test_order_counts_parts_between_single_spaces(spark):
    table = spark.createDataFrame([("the", 1), ("of the", 2), ("one of the", 3), ("of  the", 3), ("", 1)], "ngram string, n int")
    assert [r.found for r in table.select(ngram_order("ngram").alias("found")).collect()] == [1, 2, 3, 3, 1]
