"""Reference SQL (DuckDB dialect) for the jobs with the smoothed model."""

from ngramstats.plans.corpus_sql import CORPUS_CTES

_MODEL = r"""
, weighed AS (
  SELECT ngram, CAST(cnt AS DOUBLE) AS a, 3 AS n FROM seen WHERE n = 3
  UNION ALL
  SELECT s.ngram, count(l.ngram), s.n FROM seen s
  LEFT JOIN seen l ON l.n = s.n + 1 AND l.ngram[strpos(l.ngram, ' ') + 1 :] = s.ngram
  WHERE s.n < 3 GROUP BY s.ngram, s.n
), parts AS (
  SELECT *, CASE WHEN n > 1 THEN regexp_extract(ngram, '^(.*) ', 1) END AS h,
         CASE WHEN n > 1 THEN ngram[strpos(ngram, ' ') + 1 :] END AS r
  FROM weighed
), after AS (
  SELECT h, sum(a) AS s, count(*) FILTER (WHERE a > 0) AS k FROM parts WHERE n > 1 GROUP BY h
), backoffs AS (
  SELECT p.*, CASE WHEN n < 3 THEN CASE WHEN coalesce(s, 0) > 0 THEN 0.75 * k / s ELSE 1.0 END END AS backoff, coalesce(s, 0) AS s
  FROM parts p LEFT JOIN after a ON a.h = p.ngram
), p1 AS (
  SELECT *, a / (SELECT sum(a) FROM backoffs WHERE n = 1) AS prob FROM backoffs WHERE n = 1
), p2 AS (
  SELECT b.*, CASE WHEN h.s > 0 THEN greatest(b.a - 0.75, 0) / h.s + h.backoff * r.prob ELSE r.prob END AS prob
  FROM backoffs b JOIN p1 h ON h.ngram = b.h JOIN p1 r ON r.ngram = b.r WHERE b.n = 2
), p3 AS (
  SELECT b.*, greatest(b.a - 0.75, 0) / h.s + h.backoff * r.prob AS prob
  FROM backoffs b JOIN p2 h ON h.ngram = b.h JOIN p2 r ON r.ngram = b.r WHERE b.n = 3
)
"""

SMOOTHED_MODEL_SQL = CORPUS_CTES + ", seen AS (SELECT * FROM counts)" + _MODEL + """
SELECT CAST(n AS INTEGER) AS n, ngram, prob, backoff
FROM (SELECT n, ngram, prob, backoff FROM p1 UNION ALL SELECT n, ngram, prob, backoff FROM p2
      UNION ALL SELECT n, ngram, prob, backoff FROM p3)
"""

LATER_LINE_SCORES_SQL = CORPUS_CTES + """
, seen AS (SELECT n, ngram, count(*) AS cnt FROM occ WHERE written_at < TIMESTAMPTZ '2026-12-15 00:00:00+00' GROUP BY n, ngram)
""" + _MODEL + """
, asked AS (
  SELECT line_id, line_idx, ngram, regexp_extract(ngram, '^(.*) ', 1) AS h, ngram[strpos(ngram, ' ') + 1 :] AS r,
         split_part(ngram, ' ', 2) AS middle, split_part(ngram, ' ', 3) AS last
  FROM occ WHERE n = 3 AND written_at >= TIMESTAMPTZ '2026-12-15 00:00:00+00'
), scores AS (
  SELECT line_id, line_idx,
         coalesce(t.prob, coalesce(h.backoff, 1) * coalesce(r.prob, coalesce(m.backoff, 1) * coalesce(l.prob, 0))) AS p
  FROM asked a LEFT JOIN p3 t USING (ngram) LEFT JOIN p2 h ON h.ngram = a.h LEFT JOIN p2 r ON r.ngram = a.r
  LEFT JOIN p1 m ON m.ngram = a.middle LEFT JOIN p1 l ON l.ngram = a.last
)
SELECT line_id, line_idx, count(*) FILTER (WHERE p > 0) AS scored, count(*) FILTER (WHERE p = 0) AS unknown,
       sum(ln(p)) FILTER (WHERE p > 0) AS log_prob,
       exp(-sum(ln(p)) FILTER (WHERE p > 0) / count(*) FILTER (WHERE p > 0)) AS perplexity
FROM scores GROUP BY line_id, line_idx
"""
