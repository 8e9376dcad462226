"""Reject documents whose quality statistics lie far from the rest of their language and source.

Two plain rules come first: a document needs ten words, and at most a fifth of
them may lie in repeated runs of five. For those that pass, a vector of
transformed statistics is compared with robust estimates of mean and
covariance, the minimum covariance determinant: starting from medians, the
three quarters of the documents nearest to the estimate give the next one. So
neither junk nor a few odd documents shift what counts as usual.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ngramstats.llm.names import unused_name
from ngramstats.llm.small_joins import join_small
from ngramstats.session import reliable_checkpoint

#: Words in a run that counts as repeated when it is found twice.
RUN = 5
#: Share of a group's documents that estimates come from, and what makes their covariance that of all.
SHARE, CONSISTENCY = 0.75, 1.61
#: Number of times that an estimate is improved.
STEPS = 3
#: In a source's estimates those of its language count like so many documents, and in a language's those of all.
WIDER_DOCUMENTS = 20
#: Variances that natural differences between good documents have at least.
LEAST_VARIANCE = (0.25, 0.01, 0.02, 0.02)
#: Parts of a vector, and the cells of a covariance's lower triangle.
PARTS = len(LEAST_VARIANCE)
CELLS = [(i, j) for i in range(PARTS) for j in range(i + 1)]


def _after(values: Column, n: int = 1) -> Column:
    """An array from its ``n``-th element on, to zip with itself."""
    return F.slice(values, n + 1, F.greatest(F.size(values) - n, F.lit(0)))


def _both(a: Column, b: Column) -> Column:
    return F.xxhash64(a, b)


def _row() -> Column:
    """Tells rows apart that differ in any column which a verdict depends on."""
    return F.xxhash64("doc_id", F.coalesce("lang", F.lit("\0")), F.coalesce("source", F.lit("\0")), "text")


def text_statistics(documents: DataFrame) -> DataFrame:
    """Count what the rules look at, for each row; a null text counts as empty.

    ``n_words``; ``word_chars``, the code points in them; ``n_symbols``, the
    characters ``#*$%&|<>``; ``n_dup_lines``, lines with a word that equal an
    earlier line; ``n_repeat_words``, words in runs of five that the text has
    twice or more.

    Everything is worked out within the row. Each run's hash is built from
    those of shorter runs, and only texts that have one twice are looked at
    more closely. Arrays that are used several times are columns of their own,
    so that they are made once.
    """
    blank = F.lit(" \t\n\x0b\f\r")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = F.split(F.btrim(text, blank), r"[\x20\x09-\x0D]+")
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    ids = ["doc_id", "lang", "source", "row"]
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines"]
    last = F.greatest(F.size("words") - RUN + 1, F.lit(0))
    return (
        documents.select("doc_id", "lang", "source", _row().alias("row"), F.filter(words, lambda x: x != "").alias("words"), lines.alias("lines"),
                         F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"))
        .select(*ids, F.size("words").cast("long").alias("n_words"), F.length(F.array_join("words", "")).cast("long").alias("word_chars"), "n_symbols",
                (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                last.alias("last"), F.transform("words", lambda x: F.xxhash64(x)).alias("one"))
        .select(*ids, *counts, "last", "one", F.zip_with("one", _after(F.col("one")), _both).alias("two"))
        .select(*ids, *counts, "last", "one", F.zip_with("two", _after(F.col("two"), 2), _both).alias("four"))
        .select(*ids, *counts, F.slice(F.zip_with("four", _after(F.col("one"), 4), _both), F.lit(1), F.col("last")).alias("runs"))
        .select(*ids, *counts, F.when(F.size("runs") > F.size(F.array_distinct("runs")),
                                      F.sort_array(F.transform("runs", lambda x, i: F.struct(x.alias("x"), i.alias("i"))))).alias("placed"))
        .select(*ids, *counts, F.sort_array(F.array_distinct(F.flatten(F.zip_with(
            "placed", _after(F.col("placed")), lambda a, b: F.when(a["x"] == b["x"], F.array(a["i"], b["i"])).otherwise(F.array().cast("array<int>")))))).alias("starts"))
        .select(*ids, *counts, F.coalesce(F.aggregate(
            F.zip_with("starts", _after(F.col("starts")), lambda a, b: F.least(F.coalesce(b - a, F.lit(RUN)), F.lit(RUN))),
            F.lit(0), lambda total, x: total + x), F.lit(0)).cast("long").alias("n_repeat_words")))


def _factor(cov: str) -> Column:
    """Cholesky factor of a covariance, both as lower triangles, row by row."""
    of: dict[tuple[int, int], Column] = {}
    for n, (i, j) in enumerate(CELLS):
        rest = F.col(cov)[n]
        for k in range(j):
            rest = rest - of[i, k] * of[j, k]
        of[i, j] = F.sqrt(rest) if i == j else rest / of[j, j]
    return F.array(*of.values())


def _distance() -> Column:
    """Squared Mahalanobis distance of ``x`` from ``mean``, by the Cholesky ``factor`` of the covariance."""
    factor = {cell: F.col("factor")[n] for n, cell in enumerate(CELLS)}
    parts: list[Column] = []
    for i in range(PARTS):
        rest = F.col("x")[i] - F.col("mean")[i]
        for j in range(i):
            rest = rest - factor[i, j] * parts[j]
        parts.append(rest / factor[i, i])
    return sum((p * p for p in parts[1:]), parts[0] * parts[0])


def robust_estimates(vectors: DataFrame) -> DataFrame:
    """Minimum covariance determinant estimates for each ``pool`` of vectors ``x``.

    Returns ``pool``, its number of rows ``n``, ``mean`` and ``cov``, the lower
    triangle of the covariance. Only sums and quantiles by pool are shuffled.
    """
    part = [F.col("x")[i] for i in range(PARTS)]
    centre = [F.percentile_approx(p, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))) for p in part]
    quartiles = vectors.groupBy("pool").agg(F.count("*").alias("n"), F.array(*centre).alias("q"))
    spread = [F.pow((F.col("q")[i][2] - F.col("q")[i][0]) / 1.35, 2) + LEAST_VARIANCE[i] for i in range(PARTS)]
    found = quartiles.select("pool", "n", F.array(*(F.col("q")[i][1] for i in range(PARTS))).alias("mean"),
                             F.array(*(spread[i] if i == j else F.lit(0.0) for i, j in CELLS)).alias("cov"))
    for _ in range(STEPS):
        estimates = reliable_checkpoint(found.select("pool", "n", "mean", _factor("cov").alias("factor")))
        measured = join_small(vectors, estimates, "pool").select("pool", "n", "x", _distance().alias("distance"))
        limit = reliable_checkpoint(measured.groupBy("pool").agg(F.percentile_approx("distance", SHARE).alias("limit")))
        near = join_small(measured, limit, "pool").filter("distance <= limit")
        cov = [F.covar_pop(part[i], part[j]) * CONSISTENCY + (LEAST_VARIANCE[i] if i == j else 0) for i, j in CELLS]
        found = near.groupBy("pool", "n").agg(F.array(*map(F.avg, part)).alias("mean"), F.array(*cov).alias("cov"))
    return reliable_checkpoint(found)


def _blended(own: str, wider: str) -> Column:
    """Mean and covariance of a group's documents together with ``WIDER_DOCUMENTS`` of the wider group.

    Where the two centres differ, the covariance also has the doubt about the
    right one. It fades as the group grows, and a lone document cannot vouch
    for itself.
    """
    share = F.col(f"{own}.n") / (F.col(f"{own}.n") + WIDER_DOCUMENTS)

    def mixed(part: str, i: int) -> Column:
        return share * F.col(f"{own}.{part}")[i] + (1 - share) * F.col(f"{wider}.{part}")[i]

    doubt = [share * (1 - share) * (F.col(f"{own}.mean")[i] - F.col(f"{wider}.mean")[i]) for i in range(PARTS)]
    return F.struct(F.array(*(mixed("mean", i) for i in range(PARTS))).alias("mean"),
                    F.array(*(mixed("cov", n) + doubt[i] * doubt[j] for n, (i, j) in enumerate(CELLS))).alias("cov"))


def judge_quality(documents: DataFrame, farthest: float = 8.0) -> DataFrame:
    """Statistics and verdict for each row: ``row`` (a hash of it), ``doc_id``, the counts, ``base_failed``, ``distance`` and ``kept``.

    A document is kept if it passes the plain rules and its distance from its
    group's centre is at most ``farthest`` standard deviations. The vector has
    the logarithms of length, mean word length, symbols per hundred characters
    and repeated lines per hundred words; the second and last count less in
    short texts, where they vary by chance. Each language and source has estimates of its own, which lean on
    those of the language, and these on all documents, the more the fewer
    documents there are. Null languages and sources are groups like others. Rows are
    judged one by one, repeated ids included, and other columns are not
    looked at.
    """
    n = F.col("n_words")
    failed = (n < 10) | (100 * F.col("n_repeat_words") > 20 * n)
    stats = reliable_checkpoint(text_statistics(documents).withColumn("base_failed", failed))
    length = F.log(F.greatest("word_chars", F.lit(1)) / F.greatest(n, F.lit(1)))
    usual = stats.filter("n_words > 0").agg(F.percentile_approx(length, 0.5)).first()[0] or 0.0
    vector = F.array(F.log1p(n.cast("double")), (length - usual) * F.sqrt(n / (n + 100)),
                     F.log1p(100 * F.col("n_symbols") / F.greatest("word_chars", F.lit(1))),
                     F.log1p(100 * F.col("n_dup_lines") / (n + 100)))
    pools = [F.concat_ws("\0", F.lit(str(level)), *(F.coalesce(F.concat(F.lit("="), c), F.lit("")) for c in names))
             for level, names in enumerate(((), ("lang",), ("lang", "source")))]
    passed = stats.filter(~F.col("base_failed"))
    found = robust_estimates(passed.select(vector.alias("x"), F.explode(F.array(*pools)).alias("pool")))
    all_documents, language, source = pools
    level = [found.select(F.col("pool").alias(f"pool{i}"), F.struct("n", "mean", "cov").alias(f"found{i}")) for i in range(3)]
    groups = passed.select(language.alias("pool1"), source.alias("pool2")).distinct().join(level[1], "pool1").join(level[2], "pool2")
    groups = groups.join(F.broadcast(level[0].filter(F.col("pool0") == all_documents)))  # one row at most
    groups = groups.withColumn("language", _blended("found1", "found0")).withColumn("group", _blended("found2", "language"))
    groups = groups.select(F.col("pool2").alias("pool"), F.col("group.mean").alias("mean"), F.col("group.cov").alias("cov"))
    groups = reliable_checkpoint(groups.select("pool", "mean", _factor("cov").alias("factor")))
    judged = join_small(stats.withColumns({"x": vector, "pool": source}), groups, "pool", "left")
    distance = F.when(~F.col("base_failed"), F.sqrt(_distance()))
    return judged.withColumn("distance", distance).select(
        "row", "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "distance",
        F.coalesce(~F.col("base_failed") & (F.col("distance") <= farthest), F.lit(False)).alias("kept"))


def keep_usual(documents: DataFrame, farthest: float = 8.0) -> DataFrame:
    """The documents that ``judge_quality`` keeps, with all their columns."""
    mark = unused_name(documents, "rejected")
    rejected = judge_quality(documents, farthest).filter("not kept").select(F.col("row").alias(mark)).distinct()
    return documents.join(rejected, _row() == F.col(mark), "left_anti")
