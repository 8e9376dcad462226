"""Reference SQL (DuckDB dialect) for the corpus analytics jobs."""

from ngramstats.plans.corpus_sql import CORPUS_CTES

RECURSIVE_CORPUS_CTES = CORPUS_CTES.replace("WITH kept", "WITH RECURSIVE kept", 1)

NEXT_WORD_ALL_PREFIXES_SQL = CORPUS_CTES + """
SELECT prefix, word, cnt FROM (
  SELECT *, row_number() OVER (PARTITION BY prefix ORDER BY cnt DESC, word ASC) AS rk FROM tri
) WHERE rk = 1
"""

NEXT_WORD_TOP_K_SQL = CORPUS_CTES + """
SELECT prefix, rank, word, cnt FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY prefix ORDER BY cnt DESC, word ASC) AS INTEGER) AS rank
  FROM tri
) WHERE rank <= 5
"""

PREFIX_FANOUT_SQL = CORPUS_CTES + """
SELECT prefix, count(*) AS continuations, CAST(sum(cnt) AS BIGINT) AS occurrences FROM tri GROUP BY prefix
"""

NEXT_WORD_BY_CORPUS_SQL = CORPUS_CTES + """
, c AS (
  SELECT f.corpus, split_part(o.ngram, ' ', 3) AS word, count(*) AS cnt
  FROM occ o LEFT JOIN corpus_files f ON f.file_id = o.file_id
  WHERE o.n = 3 AND split_part(o.ngram, ' ', 1) || ' ' || split_part(o.ngram, ' ', 2) = 'of the'
  GROUP BY f.corpus, word
)
SELECT corpus, word, cnt FROM (
  SELECT *, row_number() OVER (PARTITION BY corpus ORDER BY cnt DESC, word ASC) AS rk FROM c
) WHERE rk = 1
"""

NEXT_WORD_DISTRIBUTION_SQL = CORPUS_CTES + """
SELECT prefix, word, cnt, CAST(sum(cnt) OVER (PARTITION BY prefix) AS BIGINT) AS prefix_cnt,
       cnt / sum(cnt) OVER (PARTITION BY prefix) AS share,
       CAST(row_number() OVER (PARTITION BY prefix ORDER BY cnt DESC, word ASC) AS INTEGER) AS rank
FROM tri
"""

GREEDY_CHAIN_SQL = RECURSIVE_CORPUS_CTES + """
, best AS (
  SELECT prefix, word, cnt FROM (
    SELECT *, row_number() OVER (PARTITION BY prefix ORDER BY cnt DESC, word ASC) AS rk FROM tri
  ) WHERE rk = 1
), chain(step, prefix, word, cnt) AS (
  SELECT 1, b.prefix, b.word, b.cnt FROM best b WHERE b.prefix = 'of the'
  UNION ALL
  SELECT c.step + 1, b.prefix, b.word, b.cnt
  FROM chain c JOIN best b ON b.prefix = split_part(c.prefix, ' ', 2) || ' ' || c.word
  WHERE c.step < 20
)
SELECT CAST(step AS INTEGER) AS step, prefix, word, cnt FROM chain
"""

HOLDOUT_ACCURACY_SQL = CORPUS_CTES + """
, t AS (
  SELECT written_at < TIMESTAMPTZ '2026-12-15 00:00:00+00' AS train,
         split_part(ngram, ' ', 1) || ' ' || split_part(ngram, ' ', 2) AS prefix,
         split_part(ngram, ' ', 3) AS word, count(*) AS cnt
  FROM occ WHERE n = 3 GROUP BY ALL
), pred AS (
  SELECT prefix, word AS pred FROM (
    SELECT *, row_number() OVER (PARTITION BY prefix ORDER BY cnt DESC, word ASC) AS rk
    FROM t WHERE train) WHERE rk = 1
), test AS (
  SELECT t.*, p.pred FROM t LEFT JOIN pred p USING (prefix) WHERE NOT t.train
)
SELECT CAST(coalesce(sum(cnt), 0) AS BIGINT) AS test_trigrams,
       CAST(coalesce(sum(CASE WHEN pred IS NOT NULL THEN cnt ELSE 0 END), 0) AS BIGINT) AS covered,
       CAST(coalesce(sum(CASE WHEN pred = word THEN cnt ELSE 0 END), 0) AS BIGINT) AS correct,
       CASE WHEN coalesce(sum(cnt), 0) > 0
            THEN CAST(sum(CASE WHEN pred = word THEN cnt ELSE 0 END) AS DOUBLE) / sum(cnt) END AS accuracy
FROM test
"""

NGRAM_COUNTS_BY_FILE_SQL = CORPUS_CTES + """
SELECT file_id, n, ngram, count(*) AS cnt FROM occ GROUP BY file_id, n, ngram
"""

NGRAM_MODEL_BY_CORPUS_SQL = CORPUS_CTES + """
, c AS (
  SELECT f.corpus, o.n, o.ngram, count(*) AS cnt
  FROM occ o LEFT JOIN corpus_files f ON f.file_id = o.file_id GROUP BY f.corpus, o.n, o.ngram
), t AS (SELECT corpus, n, CAST(sum(cnt) AS BIGINT) AS total FROM c GROUP BY corpus, n)
SELECT c.corpus, c.n, c.ngram, c.cnt, t.total, c.cnt || '/' || t.total AS fraction
FROM c JOIN t ON t.corpus IS NOT DISTINCT FROM c.corpus AND t.n = c.n
"""

NGRAM_DOCUMENT_FREQUENCY_SQL = CORPUS_CTES + """
SELECT n, ngram, count(DISTINCT file_id) AS files, count(*) AS cnt FROM occ GROUP BY n, ngram
"""

TOP_NGRAMS_PER_ORDER_SQL = CORPUS_CTES + """
SELECT n, rank, ngram, cnt FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY n ORDER BY cnt DESC, ngram ASC) AS INTEGER) AS rank
  FROM counts
) WHERE rank <= 20
"""

COUNT_OF_COUNTS_SQL = CORPUS_CTES + """
SELECT n, cnt, count(*) AS ngrams FROM counts GROUP BY n, cnt
"""

DAILY_NGRAM_COUNTS_SQL = CORPUS_CTES + """
SELECT CAST(timezone('UTC', written_at) AS DATE) AS day, n, ngram, count(*) AS cnt FROM occ GROUP BY ALL
"""

NGRAM_FIRST_SEEN_SQL = CORPUS_CTES + """
SELECT n, ngram, min(written_at) AS first_seen, max(written_at) AS last_seen, count(*) AS cnt
FROM occ GROUP BY n, ngram
"""

TRENDING_TRIGRAMS_SQL = CORPUS_CTES + """
, t AS (
  SELECT ngram,
    CAST(count(*) FILTER (WHERE written_at >= TIMESTAMPTZ '2026-12-01 00:00:00+00') AS BIGINT) AS recent_cnt,
    CAST(count(*) FILTER (WHERE written_at < TIMESTAMPTZ '2026-12-01 00:00:00+00') AS BIGINT) AS earlier_cnt
  FROM occ WHERE n = 3 GROUP BY ngram
)
SELECT ngram, recent_cnt, earlier_cnt, ratio, rank FROM (
  SELECT *, CAST(row_number() OVER (ORDER BY ratio DESC, recent_cnt DESC, ngram ASC) AS INTEGER) AS rank
  FROM (SELECT *, (recent_cnt + 1) / (earlier_cnt + 1) AS ratio FROM t WHERE recent_cnt >= 5)
) WHERE rank <= 100
"""

COLLOCATION_PMI_SQL = CORPUS_CTES + """
, tot AS (SELECT n, sum(cnt) AS total FROM counts GROUP BY n)
, uni AS (SELECT ngram AS w, cnt FROM counts WHERE n = 1)
, bi AS (SELECT split_part(ngram, ' ', 1) AS w1, split_part(ngram, ' ', 2) AS w2, cnt
         FROM counts WHERE n = 2 AND cnt >= 5)
SELECT bi.w1, bi.w2, bi.cnt,
  ln((bi.cnt / (SELECT total FROM tot WHERE n = 2)) /
     ((u1.cnt / (SELECT total FROM tot WHERE n = 1)) * (u2.cnt / (SELECT total FROM tot WHERE n = 1)))) AS pmi
FROM bi JOIN uni u1 ON u1.w = bi.w1 JOIN uni u2 ON u2.w = bi.w2
"""

VOCABULARY_OVERLAP_SQL = CORPUS_CTES + """
, v AS (
  SELECT DISTINCT f.corpus, unnest(k.t) AS word FROM klines k JOIN corpus_files f ON f.file_id = k.file_id
), s AS (SELECT corpus, count(*) AS size FROM v GROUP BY corpus)
, sh AS (
  SELECT a.corpus AS corpus_a, b.corpus AS corpus_b, count(*) AS shared
  FROM v a JOIN v b ON a.word = b.word AND a.corpus < b.corpus GROUP BY ALL
)
SELECT a.corpus AS corpus_a, b.corpus AS corpus_b, CAST(coalesce(sh.shared, 0) AS BIGINT) AS shared,
       CAST(a.size + b.size - coalesce(sh.shared, 0) AS BIGINT) AS union_size,
       coalesce(sh.shared, 0) / (a.size + b.size - coalesce(sh.shared, 0)) AS jaccard
FROM s a JOIN s b ON a.corpus < b.corpus
LEFT JOIN sh ON sh.corpus_a = a.corpus AND sh.corpus_b = b.corpus
"""

BIGRAM_REACHABILITY_SQL = RECURSIVE_CORPUS_CTES + """
, links AS (
  SELECT split_part(ngram, ' ', 1) AS src, split_part(ngram, ' ', 2) AS dst FROM counts WHERE n = 2 AND cnt >= 3
), reach(word, hops) AS (
  SELECT ngram, 0 FROM counts WHERE n = 1 AND ngram = 'the'
  UNION
  SELECT l.dst, r.hops + 1 FROM reach r JOIN links l ON l.src = r.word WHERE r.hops < 1000
)
SELECT word, CAST(min(hops) AS INTEGER) AS hops FROM reach GROUP BY word
"""
