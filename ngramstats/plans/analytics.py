"""Corpus analytics built on the n-gram counts.

Next-word answers for every prefix, per-file, per-corpus and per-day counts,
frequency-of-frequency tables, trends, collocations, vocabulary overlap and
word reachability. Each job reads ``corpus_lines`` (and ``corpus_files``
where a line's corpus matters) from ``data_dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ngramstats.functions.times import utc_day, utc_instant
from ngramstats.operators.groups import count_by_group
from ngramstats.operators.lines import kept_lines, kept_records, model_lines, physical_lines, text_tasks, tokenized
from ngramstats.operators.ngrams import (
    count_ngrams,
    ngram_model,
    occurrences,
    totals_from_counts,
    totals_from_lines,
    trigram_counts,
    with_fraction,
)
from ngramstats.operators.ranking import best_per_group, top_k_per_group
from ngramstats.session import stored
from ngramstats.sources import tables

UTC = dt.timezone.utc
#: Totals of up to so many corpora are sent to every task.
SENT_CORPORA = 100_000


def _lines(spark: SparkSession, data_dir: str, *keep: str) -> DataFrame:
    return model_lines(tables.corpus_lines(spark, data_dir), *keep)


def _file_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """``file_id -> corpus`` from the file registry (file_id is unique there)."""
    return tables.corpus_files(spark, data_dir).select("file_id", "corpus")


# ---------------------------------------------------------------- next word

def next_word_all_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every two-word prefix, its most frequent next word: ``prefix, word, cnt``."""
    return best_per_group(trigram_counts(_lines(spark, data_dir)), ["prefix"], "cnt", "word")


def next_word_top_k(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For every prefix, its ``k`` most frequent next words: ``prefix, rank, word, cnt``.

    The ``rank <= k`` filter lets Spark cut each group to ``k`` rows inside
    every map task before the shuffle, so a prefix with a huge fan-out never
    lands whole in one task.
    """
    tri = trigram_counts(_lines(spark, data_dir))
    top = top_k_per_group(tri, ["prefix"], [F.col("cnt").desc(), F.col("word").asc()], k)
    return top.select("prefix", "rank", "word", "cnt")


def prefix_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per prefix: distinct next words and trigram occurrences."""
    tri = trigram_counts(_lines(spark, data_dir))
    return tri.groupBy("prefix").agg(F.count(F.lit(1)).alias("continuations"),
                                     F.sum("cnt").alias("occurrences"))


def next_word_by_corpus(spark: SparkSession, data_dir: str, prefix: str = "of the") -> DataFrame:
    """The next word after ``prefix`` separately per corpus: ``corpus, word, cnt``.

    Candidates are filtered and counted per file first; only those few rows
    are joined to the file registry and regrouped by corpus.
    """
    per_file = trigram_counts(_lines(spark, data_dir, "file_id"), by=["file_id"]) \
        .where(F.col("prefix") == F.lit(prefix))
    per_corpus = (per_file.join(_file_corpus(spark, data_dir), "file_id", "left")
                  .groupBy("corpus", "word").agg(F.sum("cnt").alias("cnt")))
    return best_per_group(per_corpus, ["corpus"], "cnt", "word")


def next_word_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every next word's share of its prefix's trigram occurrences, and its rank.

    Output: ``prefix, word, cnt, prefix_cnt, share, rank``.

    The share's denominator and the rank come from one window over the
    prefix's distinct continuations (one shuffle, one sort); a group holds one
    row per distinct next word, so its size is bounded by the vocabulary.
    """
    tri = trigram_counts(_lines(spark, data_dir))
    by_prefix = Window.partitionBy("prefix")
    ranked = by_prefix.orderBy(F.col("cnt").desc(), F.col("word").asc())
    return (tri.withColumn("prefix_cnt", F.sum("cnt").over(by_prefix))
            .select("prefix", "word", "cnt", "prefix_cnt",
                    (F.col("cnt") / F.col("prefix_cnt")).alias("share"),
                    F.row_number().over(ranked).cast("int").alias("rank")))


def greedy_continuation_chain(spark: SparkSession, data_dir: str, prefix: str = "of the",
                              steps: int = 20) -> DataFrame:
    """Grow a chain by appending the most frequent next word and sliding the prefix.

    The best next word of every prefix is computed once and checkpointed; each
    step then sends a one-row frontier to that table, which stays where it is. Output:
    ``step, prefix, word, cnt``.
    """
    from ngramstats.session import reliable_checkpoint
    best = reliable_checkpoint(next_word_all_prefixes(spark, data_dir))
    frontier = spark.createDataFrame([(1, prefix)], "step INT, prefix STRING")
    found = []
    for _ in range(steps):
        row = reliable_checkpoint(best.join(F.broadcast(frontier), "prefix").select("step", "prefix", "word", "cnt"))
        if row.isEmpty():
            break
        found.append(row)
        frontier = row.select(
            (F.col("step") + 1).cast("int").alias("step"),
            F.concat_ws(" ", F.substring_index("prefix", " ", -1), F.col("word")).alias("prefix"))
    if not found:
        return spark.createDataFrame([], "step INT, prefix STRING, word STRING, cnt BIGINT")
    out = found[0]
    for f in found[1:]:
        out = out.unionByName(f)
    return out


def next_word_holdout_accuracy(spark: SparkSession, data_dir: str,
                               cutoff: dt.datetime | str = dt.datetime(2026, 12, 15, tzinfo=UTC)) -> DataFrame:
    """Fit the predictor on lines written before ``cutoff``; score it on later lines.

    Output (one row): ``test_trigrams, covered, correct, accuracy``.
    """
    lines = _lines(spark, data_dir, "written_at").withColumn("train", F.col("written_at") < utc_instant(cutoff))
    tri = trigram_counts(lines, by=["train"])
    preds = best_per_group(tri.where("train"), ["prefix"], "cnt", "word") \
        .select("prefix", F.col("word").alias("pred"))
    test = tri.where(~F.col("train")).join(preds, "prefix", "left")
    agg = test.agg(
        F.coalesce(F.sum("cnt"), F.lit(0)).cast("bigint").alias("test_trigrams"),
        F.coalesce(F.sum(F.when(F.col("pred").isNotNull(), F.col("cnt")).otherwise(0)), F.lit(0))
         .cast("bigint").alias("covered"),
        F.coalesce(F.sum(F.when(F.col("pred") == F.col("word"), F.col("cnt")).otherwise(0)), F.lit(0))
         .cast("bigint").alias("correct"))
    acc = F.when(F.col("test_trigrams") > 0, F.col("correct") / F.col("test_trigrams"))
    return agg.withColumn("accuracy", acc.cast("double"))


# ---------------------------------------------------------------- grouped counts

def ngram_counts_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per source file: ``file_id, n, ngram, cnt``."""
    lines = tables.corpus_lines(spark, data_dir)
    return count_by_group(kept_records(lines, ("value", "file_id")), "file_id", lines)


def ngram_model_by_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model per corpus (unknown files form the null corpus).

    Each record takes the corpus of its file along, so a task holds one table
    of n-grams, for an even share of the text. Totals are summed from the
    per-corpus counts, so the text is tokenized once. There are three for each
    corpus; unless corpora are very many, they are sent to the counts, which
    then need not move to their corpus, a large key.
    Output: ``corpus, n, ngram, cnt, total, fraction``.
    """
    files = _file_corpus(spark, data_dir)
    delivered = tables.corpus_lines(spark, data_dir)
    records = kept_records(delivered, ("value", "file_id")).join(files, "file_id", "left")
    lines = physical_lines(records.repartition(text_tasks(delivered), "line_id"), "corpus")
    counts = count_ngrams(occurrences(kept_lines(tokenized(lines)), keep=("corpus",)), ["corpus"])
    totals = totals_from_counts(counts, by=["corpus"])
    t = totals.select(F.col("corpus").alias("t_corpus"), F.col("n").alias("t_n"), "total")
    if files.select("corpus").distinct().count() <= SENT_CORPORA:
        t = F.broadcast(t)
    cond = counts["corpus"].eqNullSafe(t["t_corpus"]) & (counts["n"] == t["t_n"])
    model = counts.join(t, cond).select("corpus", "n", "ngram", "cnt", "total")
    return with_fraction(model).select("corpus", "n", "ngram", "cnt", "total", "fraction")


def ngram_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per n-gram: how many files contain it and its total occurrences."""
    by_file = ngram_counts_by_file(spark, data_dir)
    return by_file.groupBy("n", "ngram").agg(F.count(F.lit(1)).alias("files"), F.sum("cnt").alias("cnt"))


def top_ngrams_per_order(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent n-grams of each order: ``n, rank, ngram, cnt``."""
    counts = count_ngrams(occurrences(_lines(spark, data_dir)))
    top = top_k_per_group(counts, ["n"], [F.col("cnt").desc(), F.col("ngram").asc()], k)
    return top.select("n", "rank", "ngram", "cnt")


def count_of_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order and count value, how many distinct n-grams have that count."""
    counts = count_ngrams(occurrences(_lines(spark, data_dir)))
    return counts.groupBy("n", "cnt").agg(F.count(F.lit(1)).alias("ngrams"))


def daily_ngram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per UTC day of writing: ``day, n, ngram, cnt``."""
    lines = _lines(spark, data_dir, "written_at").withColumn("day", utc_day("written_at"))
    return count_ngrams(occurrences(lines, keep=("day",)), by=["day"])


def ngram_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per n-gram, the first and last writing time of a line holding it."""
    occ = occurrences(_lines(spark, data_dir, "written_at"), keep=("written_at",))
    return occ.groupBy("n", "ngram").agg(F.min("written_at").alias("first_seen"),
                                         F.max("written_at").alias("last_seen"),
                                         F.count(F.lit(1)).alias("cnt"))


def trending_trigrams(spark: SparkSession, data_dir: str,
                      cutoff: dt.datetime | str = dt.datetime(2026, 12, 1, tzinfo=UTC),
                      min_recent: int = 5, k: int = 100) -> DataFrame:
    """Trigrams whose frequency rose most after ``cutoff``.

    Output: ``ngram, recent_cnt, earlier_cnt, ratio, rank`` for the top ``k``
    by ratio, then recent count, then n-gram. The top ``k`` is a distributed
    top-k; only those ``k`` rows are numbered. Both counts of a trigram come
    from one aggregate.
    """
    lines = _lines(spark, data_dir, "written_at").withColumn("recent", F.col("written_at") >= utc_instant(cutoff))
    per = occurrences(lines, orders=(3,), keep=("recent",)).groupBy("ngram").agg(
        F.count_if("recent").alias("recent_cnt"), F.count_if(~F.col("recent")).alias("earlier_cnt"))
    ratio = ((F.col("recent_cnt") + 1) / (F.col("earlier_cnt") + 1)).cast("double")
    order = [F.col("ratio").desc(), F.col("recent_cnt").desc(), F.col("ngram").asc()]
    top = per.where(F.col("recent_cnt") >= min_recent).withColumn("ratio", ratio).orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")) \
        .select("ngram", "recent_cnt", "earlier_cnt", "ratio", "rank")


def collocation_pmi(spark: SparkSession, data_dir: str, min_count: int = 5) -> DataFrame:
    """Pointwise mutual information of adjacent word pairs seen at least
    ``min_count`` times: ``w1, w2, cnt, pmi``.

    The two order totals (two rows) are computed in one small job from line
    lengths and inlined as literals.
    """
    lines = _lines(spark, data_dir)
    counts = count_ngrams(occurrences(lines, orders=(1, 2)))
    totals = {r["n"]: r["total"] for r in totals_from_lines(lines, orders=(1, 2)).collect()}
    if not totals:
        return counts.sparkSession.createDataFrame([], "w1 STRING, w2 STRING, cnt BIGINT, pmi DOUBLE")
    t1, t2 = totals[1], totals[2]
    uni = counts.where(F.col("n") == 1).select(F.col("ngram").alias("w"), F.col("cnt").alias("c"))
    bi = (counts.where((F.col("n") == 2) & (F.col("cnt") >= min_count))
          .select(F.split("ngram", " ").alias("p"), "cnt")
          .select(F.get("p", 0).alias("w1"), F.get("p", 1).alias("w2"), "cnt"))
    u1 = uni.select(F.col("w").alias("w1"), F.col("c").alias("c1"))
    u2 = uni.select(F.col("w").alias("w2"), F.col("c").alias("c2"))
    j = bi.join(u1, "w1").join(u2, "w2")
    pmi = F.log((F.col("cnt") / t2) / ((F.col("c1") / t1) * (F.col("c2") / t1)))
    return j.select("w1", "w2", "cnt", pmi.cast("double").alias("pmi"))


def _pairs(arr: str) -> F.Column:
    """All unordered pairs ``(a, b)``, a before b, of a sorted array column."""
    idx = F.sequence(F.lit(0), F.size(arr) - 1)
    return F.flatten(F.transform(idx, lambda i: F.transform(
        F.slice(F.col(arr), i + 2, F.size(arr)), lambda b: F.struct(F.get(F.col(arr), i).alias("a"),
                                                                   b.alias("b")))))


def corpus_vocabulary_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary overlap of every pair of corpora with a non-empty vocabulary.

    Words are first grouped by the set of corpora that use them; pairs are
    then formed per distinct set, weighted by how many words share it, so the
    pairing work depends on the number of corpora and sets, not on the words.
    The vocabularies are stored, so the text is read once.
    Output: ``corpus_a, corpus_b, shared, union_size, jaccard``.
    """
    lines = _lines(spark, data_dir, "file_id").join(_file_corpus(spark, data_dir), "file_id", "inner")
    vocab = stored(lines.select("corpus", F.explode("tokens").alias("word")).distinct(), "vocabularies")
    sizes = vocab.groupBy("corpus").agg(F.count(F.lit(1)).alias("size"))
    sets = (vocab.groupBy("word").agg(F.array_sort(F.collect_set("corpus")).alias("cs"))
            .groupBy("cs").agg(F.count(F.lit(1)).alias("words")))
    shared = (sets.select(F.inline(_pairs("cs")), "words")
              .groupBy("a", "b").agg(F.sum("words").alias("shared")))
    names = sizes.agg(F.array_sort(F.collect_list("corpus")).alias("cs"))
    pairs = names.select(F.inline(_pairs("cs")))
    sa = sizes.select(F.col("corpus").alias("a"), F.col("size").alias("size_a"))
    sb = sizes.select(F.col("corpus").alias("b"), F.col("size").alias("size_b"))
    out = (pairs.join(shared, ["a", "b"], "left").join(sa, "a").join(sb, "b")
           .withColumn("shared", F.coalesce(F.col("shared"), F.lit(0)).cast("bigint")))
    union = (F.col("size_a") + F.col("size_b") - F.col("shared")).cast("bigint")
    return out.select(F.col("a").alias("corpus_a"), F.col("b").alias("corpus_b"), "shared",
                      union.alias("union_size"), (F.col("shared") / union).cast("double").alias("jaccard"))


def bigram_reachability(spark: SparkSession, data_dir: str, start: str = "the",
                        min_count: int = 3, max_hops: int | None = None) -> DataFrame:
    """Every word reachable from ``start`` through links ``a -> b`` for bigrams
    ``a b`` seen at least ``min_count`` times, with the fewest links.

    Breadth-first search as iterated joins: each round joins the new frontier
    with the link table, removes visited words and checkpoints the result, so
    lineage stays short. The link table is checkpointed once. Output:
    ``word, hops``.
    """
    from ngramstats.session import reliable_checkpoint
    lines = _lines(spark, data_dir)
    counts = count_ngrams(occurrences(lines, orders=(1, 2)))
    links = reliable_checkpoint(
        counts.where((F.col("n") == 2) & (F.col("cnt") >= min_count))
        .select(F.split("ngram", " ").alias("p"))
        .select(F.get("p", 0).alias("src"), F.get("p", 1).alias("dst")))
    seed = counts.where((F.col("n") == 1) & (F.col("ngram") == F.lit(start))) \
        .select(F.col("ngram").alias("word"), F.lit(0).cast("int").alias("hops"))
    visited = reliable_checkpoint(seed)
    frontier = visited
    hop = 0
    while not frontier.isEmpty():
        hop += 1
        if max_hops is not None and hop > max_hops:
            break
        nxt = (frontier.join(links, frontier["word"] == links["src"])
               .select(F.col("dst").alias("word")).distinct()
               .join(visited.select("word"), "word", "left_anti")
               .select("word", F.lit(hop).cast("int").alias("hops")))
        frontier = reliable_checkpoint(nxt)
        visited = reliable_checkpoint(visited.unionByName(frontier))
    return visited


def corpus_keywords(spark: SparkSession, data_dir: str, min_score: float = 10.83) -> DataFrame:
    """Words used significantly more often in one corpus than in all others together.

    ``score`` is the log-likelihood ratio of the word's frequency there and
    elsewhere. Words are counted per file before files meet their corpora.
    Output: ``corpus, word, cnt, other_cnt, score``.
    """
    in_files = count_ngrams(occurrences(_lines(spark, data_dir, "file_id"), orders=(1,), keep=("file_id",)), ["file_id"])
    counts = (in_files.join(_file_corpus(spark, data_dir), "file_id")
              .groupBy("corpus", F.col("ngram").alias("word")).agg(F.sum("cnt").alias("cnt")))
    words = counts.groupBy("word").agg(F.sum("cnt").alias("everywhere"))
    sizes = counts.groupBy("corpus").agg(F.sum("cnt").alias("size"))
    everything = F.broadcast(sizes.agg(F.sum("size").alias("all_words")))
    sizes = sizes.join(everything, F.lit(True)).select("corpus", "size", (F.col("all_words") - F.col("size")).alias("other_size"))
    a, b = F.col("cnt").cast("double"), F.col("other_cnt").cast("double")
    c, d = F.col("size"), F.col("other_size")
    rate = (a + b) / (c + d)
    score = 2 * (a * F.ln(a / (c * rate)) + F.when(b > 0, b * F.ln(b / (d * rate))).otherwise(0.0))
    return (counts.join(words, "word").join(sizes, "corpus").where("other_size > 0")
            .withColumn("other_cnt", F.col("everywhere") - F.col("cnt")).where(a / c > b / d)
            .select("corpus", "word", "cnt", "other_cnt", score.alias("score")).where(F.col("score") >= min_score))
