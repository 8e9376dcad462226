"""Jobs over the text outputs that model runs stored (``count_file_lines``).

They read counts, totals and model lines back, set aside lines that do not
parse, answer next-word questions from stored counts, and check or rebuild a
run's outputs without rereading its corpus.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ngramstats.functions.text import format_fraction, is_two_word_prefix, normalize_path, path_inside, tokenize
from ngramstats.operators.ngrams import totals_from_counts
from ngramstats.operators.ranking import best_overall, best_per_group
from ngramstats.session import reliable_checkpoint, scratch_path
from ngramstats.sinks.text import check_output_paths, copy_folder, kv_lines, replace_folder, write_parquet, write_text
from ngramstats.sources import tables
from ngramstats.sources.stored import (
    COUNT,
    MODEL,
    TOTALS,
    line_is_malformed,
    malformed_counts,
    malformed_model,
    run_counts,
    run_order_totals,
    stored_counts,
    stored_model,
    stored_totals_lines,
    stored_trigrams,
)

DEFAULT_PREFIX = "united states"
#: Totals of up to so many runs and orders are sent to every task.
SENT_TOTALS = 100_000


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.count_file_lines(spark, data_dir)


def _sent_if_few(totals: DataFrame) -> DataFrame:
    """``totals``, stored and counted, to be sent to every task if they are few.

    A run and order may hold a large share of all counts, so counts should
    not be brought together by these keys just to learn their total.
    """
    stored = reliable_checkpoint(totals)
    return F.broadcast(stored) if stored.count() <= SENT_TOTALS else stored


def successful_model_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """``model_runs`` rows of kind ``ngram_model`` with status ``SUCCEEDED``."""
    return (tables.model_runs(spark, data_dir)
            .where((F.col("kind") == "ngram_model") & (F.col("status") == "SUCCEEDED")))


def latest_successful_run(spark: SparkSession, data_dir: str, earliest: bool = False) -> DataFrame:
    """One row (``run_id``): the latest (or earliest) successful model run,
    ties to the smaller ``run_id``. Used when a job is given no run."""
    order = F.col("submitted_at").asc() if earliest else F.col("submitted_at").desc()
    return (successful_model_runs(spark, data_dir)
            .orderBy(order, F.col("run_id").asc()).limit(1).select("run_id"))


def _one_run(spark: SparkSession, data_dir: str, lines: DataFrame, run_id: int | None,
             earliest: bool = False) -> DataFrame:
    """Restrict stored lines to one run: a literal filter (pushed into the scan)
    when given, else a semi-join with the one-row default run."""
    if run_id is not None:
        return lines.where(F.col("run_id") == F.lit(run_id))
    pick = latest_successful_run(spark, data_dir, earliest)
    return lines.join(F.broadcast(pick), "run_id", "left_semi")


def scan_count_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed stored count lines: ``rec_id, run_id, ngram, n, cnt``."""
    return stored_counts(_lines(spark, data_dir))


def answer_requests_with_backoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer requests however they are typed, from their last two words or else their last one.

    Output: ``request_id, word, cnt`` and ``n``, the order of the n-gram that
    gave the answer. Requests without any candidate have no row.
    """
    words = tokenize("prefix")
    last, before = F.get(words, F.size(words) - 1), F.get(words, F.size(words) - 2)
    asks = (tables.prefix_requests(spark, data_dir)
            .select("request_id", F.col("count_run_id").alias("run_id"), last.alias("one"), F.concat(before, F.lit(" "), last).alias("two"))
            .where(F.col("one").isNotNull()))
    counts = stored_counts(_lines(spark, data_dir))
    for key, n in (("two", 3), ("one", 2)):
        after = counts.where(F.col("n") == n).select("run_id", F.substring_index("ngram", " ", n - 1).alias(key),
                                                     F.substring_index("ngram", " ", -1).alias("word"), "cnt")
        after = after.join(asks.select("run_id", key).distinct(), ["run_id", key], "left_semi")
        best = best_per_group(after, ["run_id", key], "cnt", "word")
        asks = asks.join(best.select("run_id", key, F.struct("word", "cnt", F.lit(n).alias("n")).alias(f"by_{key}")), ["run_id", key], "left")
    return (asks.select("request_id", F.coalesce("by_two", "by_one").alias("best")).where(F.col("best").isNotNull())
            .select("request_id", "best.word", "best.cnt", "best.n"))


def quarantine_count_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed stored count lines: ``rec_id, run_id, reason``."""
    return malformed_counts(_lines(spark, data_dir))


def write_quarantine(spark: SparkSession, data_dir: str, good_path: str, bad_path: str) -> None:
    """Store readable counts and quarantined lines apart, as Parquet."""
    check_output_paths(spark, [good_path, bad_path], [tables.table_path(data_dir, tables.COUNT_FILE_LINES)])
    lines = _lines(spark, data_dir)
    write_parquet(stored_counts(lines), good_path)
    write_parquet(malformed_counts(lines), bad_path)


def quarantine_model_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed stored model lines: ``rec_id, run_id, reason``."""
    return malformed_model(_lines(spark, data_dir))


def write_model_quarantine(spark: SparkSession, data_dir: str, good_path: str, bad_path: str) -> None:
    """Store the readable model and its quarantined lines apart, as Parquet."""
    check_output_paths(spark, [good_path, bad_path], [tables.table_path(data_dir, tables.COUNT_FILE_LINES)])
    write_parquet(scan_model_table(spark, data_dir), good_path)
    write_parquet(quarantine_model_lines(spark, data_dir), bad_path)


def prefix_continuations(spark: SparkSession, data_dir: str, run_id: int | None = None,
                         prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Stored trigrams of one run continuing ``prefix``: ``rec_id, word, cnt``."""
    tri = stored_trigrams(_one_run(spark, data_dir, _lines(spark, data_dir), run_id))
    return tri.where(F.col("prefix") == F.lit(prefix)).select("rec_id", "word", "cnt")


def predict_next_word(spark: SparkSession, data_dir: str, run_id: int | None = None,
                      prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """The word that most often follows ``prefix`` in one run's stored counts.

    Zero or one row ``word, cnt``; ties go to the smallest word.
    """
    cands = prefix_continuations(spark, data_dir, run_id, prefix)
    return best_overall(cands, "cnt", "word")


def store_prediction(prediction: DataFrame, result_dir: str, count_dir: str) -> None:
    """Write ``word<TAB>cnt`` to ``result_dir``, refusing a path equal to or
    inside the count folder (or containing it)."""
    check_output_paths(prediction.sparkSession, [result_dir], [count_dir])
    write_text(kv_lines(prediction, "word", "cnt"), result_dir)


def predict_next_word_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every stored request from the counts of the run it names.

    Only (run, prefix) pairs that some request asks for are ranked: trigrams
    are semi-joined to the requested pairs before the best-of-group step.
    Output: ``request_id, word, cnt``.
    """
    reqs = (tables.prefix_requests(spark, data_dir)
            .where(F.col("prefix").isNotNull())
            .select("request_id", F.col("count_run_id").alias("run_id"), "prefix"))
    wanted = reqs.select("run_id", "prefix").distinct()
    tri = stored_trigrams(_lines(spark, data_dir)).join(wanted, ["run_id", "prefix"], "left_semi")
    best = best_per_group(tri, ["run_id", "prefix"], "cnt", "word")
    return reqs.join(best, ["run_id", "prefix"], "inner").select("request_id", "word", "cnt")


def resume_model_from_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute totals and the model from each run's stored counts.

    Totals are summed from the stored lines, before equal n-grams are brought
    together. Output: ``run_id, n, ngram, cnt, total, fraction``.
    """
    lines = _lines(spark, data_dir)
    counts = run_counts(lines)
    totals = _sent_if_few(totals_from_counts(stored_counts(lines), by=["run_id"]))
    return (counts.join(totals, ["run_id", "n"])
            .select("run_id", "n", "ngram", "cnt", "total",
                    format_fraction("cnt", "total").alias("fraction")))


def store_resumed_model(spark: SparkSession, data_dir: str, out_dirs: dict[int, tuple[str, str]]) -> None:
    """Write each run's recomputed totals and model, replacing partial outputs.

    ``out_dirs`` maps ``run_id`` to ``(prob_dir, final_dir)``. All runs' models
    are computed once and stored by run, so each output reads only its own.
    """
    check_output_paths(spark, [path for pair in out_dirs.values() for path in pair], [tables.table_path(data_dir, tables.COUNT_FILE_LINES)])
    model = resume_model_from_counts(spark, data_dir).where(F.col("run_id").isin(list(out_dirs)))
    folder = scratch_path(spark, "resumed-models")
    model.repartitionByRange("run_id", "ngram").write.partitionBy("run_id").parquet(folder)
    by_run = spark.read.schema(model.schema).parquet(folder)
    for rid, (prob_dir, final_dir) in out_dirs.items():
        run = by_run.where(F.col("run_id") == F.lit(rid))
        write_text(kv_lines(run.select("n", "total").distinct(), "n", "total"), prob_dir)
        write_text(kv_lines(run, "ngram", "fraction"), final_dir)


def read_stored_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per run with parsed totals lines.

    ``total_k`` holds order ``k``'s total when exactly one line has that
    order; ``complete`` is true iff all three are set and no other order
    appears. Output: ``run_id, total_1, total_2, total_3, complete``.
    """
    t = stored_totals_lines(_lines(spark, data_dir))
    aggs = []
    for k in (1, 2, 3):
        aggs.append(F.sum(F.when(F.col("n") == k, 1).otherwise(0)).alias(f"c{k}"))
        aggs.append(F.max(F.when(F.col("n") == k, F.col("total"))).alias(f"t{k}"))
    aggs.append(F.sum(F.when(~F.col("n").isin(1, 2, 3), 1).otherwise(0)).alias("other"))
    g = t.groupBy("run_id").agg(*aggs)
    cols = [F.when(F.col(f"c{k}") == 1, F.col(f"t{k}")).alias(f"total_{k}") for k in (1, 2, 3)]
    complete = ((F.col("c1") == 1) & (F.col("c2") == 1) & (F.col("c3") == 1) & (F.col("other") == 0))
    return g.select("run_id", *cols, complete.alias("complete"))


def stored_totals_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's stored totals with the sum of its own stored counts.

    Output: ``run_id, n, stored_total, counted_total, matches`` for n = 1..3.
    """
    lines = _lines(spark, data_dir)
    runs = (lines.where(F.col("dir_kind").isin(COUNT, TOTALS)).select("run_id").distinct()
            .select("run_id", F.explode(F.array(*[F.lit(k).cast("int") for k in (1, 2, 3)])).alias("n")))
    stored = (run_order_totals(lines).select("run_id", F.col("n").try_cast("int").alias("n"),
                                             F.col("total").alias("stored_total"))
              .where(F.col("n").isNotNull()))
    counted = (stored_counts(lines).groupBy("run_id", "n")
               .agg(F.sum("cnt").alias("counted_total")))
    out = runs.join(stored, ["run_id", "n"], "left").join(counted, ["run_id", "n"], "left")
    matches = F.coalesce(F.col("stored_total") == F.col("counted_total"), F.lit(False))
    return out.select("run_id", "n", "stored_total", "counted_total", matches.alias("matches"))


def merge_count_runs(spark: SparkSession, data_dir: str, run_ids: Sequence[int] | None = None) -> DataFrame:
    """Combine the stored counts of several runs (default: every successful
    model run). Output: ``ngram, n, cnt, runs``."""
    counts = run_counts(_lines(spark, data_dir))
    if run_ids is None:
        chosen = successful_model_runs(spark, data_dir).select("run_id").distinct()
        counts = counts.join(chosen, "run_id", "left_semi")
    else:
        counts = counts.where(F.col("run_id").isin(list(run_ids)))
    return (counts.groupBy("ngram", "n")
            .agg(F.sum("cnt").alias("cnt"), F.count(F.lit(1)).alias("runs"))
            .select("ngram", "n", "cnt", "runs"))


def store_merged_counts(spark: SparkSession, data_dir: str, out_path: str,
                        run_ids: Sequence[int] | None = None) -> None:
    """Write the merged counts as ``ngram<TAB>cnt`` text."""
    check_output_paths(spark, [out_path], [tables.table_path(data_dir, tables.COUNT_FILE_LINES)])
    write_text(kv_lines(merge_count_runs(spark, data_dir, run_ids), "ngram", "cnt"), out_path)


def compare_count_runs(spark: SparkSession, data_dir: str, run_a: int | None = None,
                       run_b: int | None = None) -> DataFrame:
    """Compare two runs' stored counts n-gram by n-gram (defaults: the earliest
    and the latest successful model runs). Output: ``ngram, n, cnt_a, cnt_b, delta``."""
    lines = _lines(spark, data_dir)
    a = run_counts(_one_run(spark, data_dir, lines, run_a, earliest=True)).select(
        "ngram", F.col("n").alias("n_a"), F.col("cnt").alias("cnt_a"))
    b = run_counts(_one_run(spark, data_dir, lines, run_b)).select(
        "ngram", F.col("n").alias("n_b"), F.col("cnt").alias("cnt_b"))
    j = a.join(b, "ngram", "full_outer")
    delta = F.coalesce(F.col("cnt_b"), F.lit(0)) - F.coalesce(F.col("cnt_a"), F.lit(0))
    return j.select("ngram", F.coalesce("n_a", "n_b").alias("n"), "cnt_a", "cnt_b", delta.alias("delta"))


def usable_totals(lines: DataFrame) -> DataFrame:
    """Per run and order, the stored total when all its totals lines agree.

    Output: ``run_id, n INT, total``.
    """
    t = stored_totals_lines(lines)
    return (t.groupBy("run_id", "n")
            .agg(F.count_distinct("total").alias("k"), F.min("total").alias("total"))
            .where(F.col("k") == 1)
            .select("run_id", F.col("n").try_cast("int").alias("n"), "total"))


def model_from_stored_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild model lines from stored counts and stored totals.

    Output: ``run_id, n, ngram, cnt, total, fraction``.
    """
    lines = _lines(spark, data_dir)
    counts = run_counts(lines)
    return (counts.join(_sent_if_few(usable_totals(lines)), ["run_id", "n"])
            .select("run_id", "n", "ngram", "cnt", "total",
                    format_fraction("cnt", "total").alias("fraction")))


def store_model_from_totals(spark: SparkSession, data_dir: str, run_id: int, model_dir: str) -> None:
    """Write one run's rebuilt model as ``ngram<TAB>cnt/total`` text."""
    check_output_paths(spark, [model_dir], [tables.table_path(data_dir, tables.COUNT_FILE_LINES)])
    model = model_from_stored_totals(spark, data_dir).where(F.col("run_id") == run_id)
    write_text(kv_lines(model, "ngram", "fraction"), model_dir)


def missing_stored_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs and orders that have counts but no usable stored total: ``run_id, n``."""
    lines = _lines(spark, data_dir)
    have = run_counts(lines).select("run_id", "n").distinct()
    return have.join(usable_totals(lines), ["run_id", "n"], "left_anti")


def scan_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed stored model lines: ``rec_id, run_id, ngram, n, cnt, total``."""
    return stored_model(_lines(spark, data_dir))


def stored_model_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every well-formed model line against its run's stored counts and totals.

    Output: ``rec_id, run_id, status`` with status ``count_mismatch``,
    ``total_mismatch`` or ``ok``.
    """
    lines = _lines(spark, data_dir)
    model = stored_model(lines)
    counts = run_counts(lines).select("run_id", "ngram", F.col("cnt").alias("stored_cnt"))
    totals = _sent_if_few(run_order_totals(lines).select(
        "run_id", F.col("n").alias("tn"), F.col("total").alias("stored_total")))
    j = (model.withColumn("tn", F.col("n").cast("bigint")).join(counts, ["run_id", "ngram"], "left")
         .join(totals, ["run_id", "tn"], "left"))
    status = (F.when(F.col("stored_cnt").isNull() | (F.col("stored_cnt") != F.col("cnt")), "count_mismatch")
               .when(F.col("stored_total").isNull() | (F.col("stored_total") != F.col("total")), "total_mismatch")
               .otherwise("ok"))
    return j.select("rec_id", "run_id", status.alias("status"))


def run_outputs_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and output kind: lines, part files, malformed and repeated lines."""
    lines = _lines(spark, data_dir)
    return (lines.withColumn("bad", line_is_malformed(lines))
            .groupBy("run_id", "dir_kind")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_distinct("part_file").alias("part_files"),
                 F.sum(F.when(F.col("bad"), 1).otherwise(0)).cast("bigint").alias("malformed"),
                 F.count_distinct("value").alias("distinct_values"))
            .select("run_id", "dir_kind", "lines", "part_files", "malformed",
                    (F.col("lines") - F.col("distinct_values")).alias("repeated")))


def tied_predictions(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    """Prefixes in one run whose top continuation is tied.

    A word's count is its highest count among its lines. Output:
    ``prefix, top_cnt, words (sorted), winner``.
    """
    tri = stored_trigrams(_one_run(spark, data_dir, _lines(spark, data_dir), run_id))
    words = tri.groupBy("prefix", "word").agg(F.max("cnt").alias("cnt"))
    top = words.groupBy("prefix").agg(F.max("cnt").alias("top_cnt"))
    tied = words.join(top, "prefix").where(F.col("cnt") == F.col("top_cnt"))
    return (tied.groupBy("prefix", "top_cnt")
            .agg(F.array_sort(F.collect_list("word")).alias("words"), F.count(F.lit(1)).alias("k"))
            .where(F.col("k") >= 2)
            .select("prefix", "top_cnt", "words", F.get(F.col("words"), 0).alias("winner")))


def request_coverage_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per requested run: requests, well-formed ones, answerable ones, and
    whether the run is a known model run."""
    reqs = tables.prefix_requests(spark, data_dir).select("count_run_id", "prefix")
    cands = (stored_trigrams(_lines(spark, data_dir))
             .select(F.col("run_id").alias("count_run_id"), "prefix").distinct()
             .withColumn("has", F.lit(True)))
    known = (tables.model_runs(spark, data_dir).where(F.col("kind") == "ngram_model")
             .select(F.col("run_id").alias("count_run_id")).distinct().withColumn("known", F.lit(True)))
    valid = is_two_word_prefix("prefix")
    j = reqs.join(cands, ["count_run_id", "prefix"], "left")
    g = j.groupBy("count_run_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum(F.when(valid, 1).otherwise(0)).cast("bigint").alias("valid"),
        F.sum(F.when(valid & F.col("has").isNotNull(), 1).otherwise(0)).cast("bigint").alias("answered"))
    return (g.join(known, "count_run_id", "left")
            .select("count_run_id", "requests", "valid", "answered",
                    F.coalesce(F.col("known"), F.lit(False)).alias("known")))


def invalid_prefix_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests that cannot be answered as typed: ``request_id, reason``."""
    reqs = tables.prefix_requests(spark, data_dir).select("request_id", "count_run_id", "prefix")
    known = (tables.model_runs(spark, data_dir).where(F.col("kind") == "ngram_model")
             .select(F.col("run_id").alias("count_run_id")).distinct().withColumn("known", F.lit(True)))
    reason = (F.when(F.col("prefix").isNull(), "null_prefix")
               .when(~is_two_word_prefix("prefix"), "bad_prefix")
               .when(F.col("known").isNull(), "unknown_run"))
    return (reqs.join(known, "count_run_id", "left")
            .select("request_id", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def latest_model_per_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per normalized input folder, the latest successful model run.

    Output: ``in_dir, run_id, submitted_at, count_dir, runs``.
    """
    ok = (successful_model_runs(spark, data_dir).where(F.col("count_dir").isNotNull())
          .select(normalize_path("in_dir").alias("in_dir"), "run_id", "submitted_at",
                  normalize_path("count_dir").alias("count_dir")))
    key = F.struct(F.bitwise_not(F.unix_micros("submitted_at")).alias("t"), "run_id", "submitted_at", "count_dir")
    return (ok.groupBy("in_dir").agg(F.min(key).alias("b"), F.count(F.lit(1)).alias("runs"))
            .select("in_dir", "b.run_id", "b.submitted_at", "b.count_dir", "runs"))


def _next_word_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-word runs resolved to their source model run, refused ones removed.

    Output: ``run_id, source_run_id, prefix, result_dir``.
    """
    runs = tables.model_runs(spark, data_dir)
    nw = (runs.where(F.col("kind") == "next_word")
          .select("run_id", "prefix", normalize_path("in_dir").alias("in_dir"),
                  normalize_path("result_dir").alias("result_dir")))
    src = (runs.where(F.col("kind") == "ngram_model")
           .select(F.col("run_id").alias("source_run_id"), F.col("submitted_at").alias("src_at"),
                   normalize_path("count_dir").alias("in_dir"))
           .where(F.col("in_dir").isNotNull()))
    cand = nw.join(src, "in_dir")
    key = F.struct(F.bitwise_not(F.unix_micros("src_at")).alias("t"), F.col("source_run_id").alias("s"))
    pick = cand.groupBy("run_id").agg(F.min(key).alias("b")).select("run_id", F.col("b.s").alias("source_run_id"))
    ok = nw.join(pick, "run_id").where(
        F.col("prefix").isNotNull() & F.col("result_dir").isNotNull()
        & ~path_inside(F.col("result_dir"), F.col("in_dir"))
        & ~path_inside(F.col("in_dir"), F.col("result_dir")))
    return ok.select("run_id", "source_run_id", "prefix", "result_dir")


def replay_next_word_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every submitted next-word job from its source run's stored counts.

    Output: ``run_id, source_run_id, word, cnt``.
    """
    jobs = _next_word_jobs(spark, data_dir)
    wanted = jobs.select(F.col("source_run_id").alias("run_id"), "prefix").distinct()
    tri = stored_trigrams(_lines(spark, data_dir)).join(wanted, ["run_id", "prefix"], "left_semi")
    best = best_per_group(tri, ["run_id", "prefix"], "cnt", "word").withColumnRenamed("run_id", "source_run_id")
    return jobs.join(best, ["source_run_id", "prefix"]).select("run_id", "source_run_id", "word", "cnt")


def store_replayed_answers(spark: SparkSession, data_dir: str, root: str = "") -> list[str]:
    """Write each answered job's ``word<TAB>cnt`` to its result folder, and return these folders.

    With a ``root``, results go to the same paths below it, so that jobs can be
    replayed in a folder of their own; without, each goes where its job says,
    on the file system that it names. Of jobs that share a folder the latest
    one's answer stays, as if they had run in turn. Refused jobs write nothing,
    and nothing is written if a folder overlaps another or the count lines.
    One Spark job writes all answers; the driver then puts each, a single line,
    in its place.
    """
    submitted = tables.model_runs(spark, data_dir).select("run_id", "submitted_at", F.rtrim("result_dir", F.lit("/")).alias("full"))
    path = F.concat(F.lit(root.rstrip("/")), F.col("result_dir")) if root else F.col("full")
    answers = (replay_next_word_runs(spark, data_dir)
               .join(_next_word_jobs(spark, data_dir).select("run_id", "result_dir"), "run_id").join(submitted, "run_id")
               .groupBy(path.alias("path")).agg(F.max(F.struct("submitted_at", "run_id", "word", "cnt")).alias("last")))
    answers = reliable_checkpoint(answers.select("path", "last.run_id", "last.word", "last.cnt"))
    places = {row["run_id"]: row["path"] for row in answers.select("run_id", "path").collect()}
    check_output_paths(spark, places.values(), [tables.table_path(data_dir, tables.COUNT_FILE_LINES)])
    folder = scratch_path(spark, "answers")
    answers.select("run_id", F.concat_ws("\t", "word", "cnt").alias("value")).write.partitionBy("run_id").option("lineSep", "\n").text(folder)
    for run_id, place in places.items():
        replace_folder(spark, place, lambda new, answer=f"{folder}/run_id={run_id}": copy_folder(spark, answer, new))
    return sorted(places.values())


def validate_run_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag submitted runs whose outputs would delete their input or each other.

    A purely row-wise check (no shuffle). Output: ``run_id, refused``.
    """
    return tables.model_runs(spark, data_dir).select("run_id", _paths_refused().alias("refused"))


def _paths_refused() -> F.Column:
    def bad(c: str) -> F.Column:
        return F.col(c).isNull() | (F.col(c) == "")

    def overlap(a: str, b: str) -> F.Column:
        na, nb = normalize_path(a), normalize_path(b)
        return path_inside(na, nb) | path_inside(nb, na)

    outs = ("count_dir", "prob_dir", "final_dir")
    model_bad = bad("in_dir")
    for c in outs:
        model_bad = model_bad | bad(c) | overlap(c, "in_dir")
    model_bad = (model_bad | overlap("count_dir", "prob_dir") | overlap("count_dir", "final_dir")
                 | overlap("prob_dir", "final_dir"))
    nw_bad = bad("in_dir") | bad("result_dir") | overlap("result_dir", "in_dir")
    refused = (F.when(F.col("kind") == "ngram_model", model_bad)
                .when(F.col("kind") == "next_word", nw_bad)
                .otherwise(F.lit(True)))
    return F.coalesce(refused, F.lit(True))


def model_runs_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run kind: all runs, those whose paths are refused, and those with complete stored outputs.

    Complete means lines of all three kinds and one total for each order.
    Only model runs store outputs, so ``complete`` is null for other kinds.
    Output: ``kind, runs, refused, complete``.
    """
    kinds = _lines(spark, data_dir).where(F.col("dir_kind").isin(COUNT, TOTALS, MODEL)).groupBy("run_id").agg(
        F.count_distinct("dir_kind").alias("kinds"))
    complete = (read_stored_totals(spark, data_dir).where("complete").join(kinds.where("kinds = 3"), "run_id")
                .select("run_id", F.lit(True).alias("complete")))
    runs = tables.model_runs(spark, data_dir).withColumn("refused", _paths_refused()).join(complete, "run_id", "left")
    return (runs.groupBy("kind").agg(F.count("*").alias("runs"), F.count_if("refused").alias("refused"), F.count("complete").alias("complete"))
            .withColumn("complete", F.when(F.col("kind") == "ngram_model", F.col("complete"))))
