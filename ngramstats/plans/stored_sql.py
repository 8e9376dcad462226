"""Reference SQL (DuckDB dialect) for the jobs over stored run outputs.

``STORED_CTES`` parses every ``count_file_lines`` row once: split at the first
tab, strip U+0000..U+0020 from both sides, and read integers as an optional
sign plus digits within signed 64 bits.
"""

from ngramstats.plans.corpus_sql import CORPUS_CTES

STORED_CTES = r"""
WITH split AS (
  SELECT rec_id, run_id, dir_kind, part_file, line_no, value, instr(value, chr(9)) AS tab
  FROM count_file_lines
), parsed AS (
  SELECT *,
    CASE WHEN tab > 0 THEN regexp_replace(substr(value, 1, tab - 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END AS k,
    CASE WHEN tab > 0 THEN regexp_replace(substr(value, tab + 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END AS v
  FROM split
), typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(v, '[+-]?[0-9]+') THEN TRY_CAST(v AS BIGINT) END AS iv,
    CASE WHEN regexp_full_match(k, '[+-]?[0-9]+') THEN TRY_CAST(k AS BIGINT) END AS ik,
    CAST(len(string_split(k, ' ')) AS INTEGER) AS n
  FROM parsed
), counts AS (
  SELECT rec_id, run_id, k AS ngram, n, iv AS cnt FROM typed
  WHERE dir_kind = 'count' AND tab > 0 AND iv IS NOT NULL
), run_counts AS (
  SELECT run_id, ngram, n, sum(cnt) AS cnt FROM counts GROUP BY run_id, ngram, n
), totals_lines AS (
  SELECT rec_id, run_id, ik AS n, iv AS total FROM typed
  WHERE dir_kind = 'totals' AND tab > 0 AND iv IS NOT NULL AND ik IS NOT NULL
), tri AS (
  SELECT rec_id, run_id, split_part(ngram, ' ', 1) || ' ' || split_part(ngram, ' ', 2) AS prefix,
         split_part(ngram, ' ', 3) AS word, cnt
  FROM counts WHERE n = 3
), default_run AS (
  SELECT run_id FROM model_runs WHERE kind = 'ngram_model' AND status = 'SUCCEEDED'
  ORDER BY submitted_at DESC, run_id LIMIT 1
)
"""

SCANNED_COUNTS_SQL = STORED_CTES + """
SELECT rec_id, run_id, ngram, n, cnt FROM counts
"""

QUARANTINED_COUNTS_SQL = STORED_CTES + """
SELECT rec_id, run_id, CASE WHEN tab = 0 THEN 'no_tab' ELSE 'bad_count' END AS reason
FROM typed WHERE dir_kind = 'count' AND (tab = 0 OR iv IS NULL)
"""

PREDICTED_WORD_SQL = STORED_CTES + """
SELECT word, cnt FROM tri WHERE run_id = (SELECT run_id FROM default_run) AND prefix = 'united states'
ORDER BY cnt DESC, word ASC LIMIT 1
"""

BATCH_PREDICTIONS_SQL = STORED_CTES + """
SELECT request_id, word, cnt FROM (
  SELECT r.request_id, t.word, t.cnt,
         row_number() OVER (PARTITION BY r.request_id ORDER BY t.cnt DESC, t.word ASC) AS rk
  FROM prefix_requests r JOIN tri t ON t.run_id = r.count_run_id AND t.prefix = r.prefix
) WHERE rk = 1
"""

PREFIX_CONTINUATIONS_SQL = STORED_CTES + """
SELECT rec_id, word, cnt FROM tri WHERE run_id = (SELECT run_id FROM default_run) AND prefix = 'united states'
"""

RESUMED_MODEL_SQL = STORED_CTES + """
, tot AS (SELECT run_id, n, sum(cnt) AS total FROM run_counts GROUP BY run_id, n)
SELECT run_id, n, ngram, CAST(cnt AS BIGINT) AS cnt, CAST(total AS BIGINT) AS total,
       CAST(cnt AS BIGINT) || '/' || CAST(total AS BIGINT) AS fraction
FROM run_counts JOIN tot USING (run_id, n)
"""

STORED_TOTALS_SQL = STORED_CTES + """
SELECT run_id,
  CASE WHEN count(*) FILTER (WHERE n = 1) = 1 THEN max(total) FILTER (WHERE n = 1) END AS total_1,
  CASE WHEN count(*) FILTER (WHERE n = 2) = 1 THEN max(total) FILTER (WHERE n = 2) END AS total_2,
  CASE WHEN count(*) FILTER (WHERE n = 3) = 1 THEN max(total) FILTER (WHERE n = 3) END AS total_3,
  (count(*) FILTER (WHERE n = 1) = 1 AND count(*) FILTER (WHERE n = 2) = 1
   AND count(*) FILTER (WHERE n = 3) = 1 AND count(*) FILTER (WHERE n NOT IN (1, 2, 3)) = 0) AS complete
FROM totals_lines GROUP BY run_id
"""

STORED_TOTALS_CHECK_SQL = STORED_CTES + """
, runs AS (SELECT DISTINCT run_id FROM count_file_lines WHERE dir_kind IN ('count', 'totals'))
, orders AS (SELECT run_id, CAST(o AS INTEGER) AS n FROM runs, (VALUES (1), (2), (3)) v(o))
, st AS (SELECT run_id, n, CASE WHEN count(*) = 1 THEN max(total) END AS stored_total
         FROM totals_lines GROUP BY run_id, n)
, ct AS (SELECT run_id, n, CAST(sum(cnt) AS BIGINT) AS counted_total FROM counts GROUP BY run_id, n)
SELECT o.run_id, o.n, st.stored_total, ct.counted_total,
       coalesce(st.stored_total = ct.counted_total, false) AS matches
FROM orders o LEFT JOIN st ON st.run_id = o.run_id AND st.n = o.n
LEFT JOIN ct ON ct.run_id = o.run_id AND ct.n = o.n
"""

MERGED_COUNTS_SQL = STORED_CTES + """
, chosen AS (SELECT run_id FROM model_runs WHERE kind = 'ngram_model' AND status = 'SUCCEEDED')
SELECT ngram, n, CAST(sum(cnt) AS BIGINT) AS cnt, count(*) AS runs
FROM run_counts WHERE run_id IN (SELECT run_id FROM chosen)
GROUP BY ngram, n
"""

COMPARED_RUNS_SQL = STORED_CTES + """
, ok AS (SELECT run_id, submitted_at FROM model_runs WHERE kind = 'ngram_model' AND status = 'SUCCEEDED')
, ra AS (SELECT run_id FROM ok ORDER BY submitted_at ASC, run_id LIMIT 1)
, rb AS (SELECT run_id FROM ok ORDER BY submitted_at DESC, run_id LIMIT 1)
, a AS (SELECT ngram, n, cnt FROM run_counts WHERE run_id = (SELECT run_id FROM ra))
, b AS (SELECT ngram, n, cnt FROM run_counts WHERE run_id = (SELECT run_id FROM rb))
SELECT coalesce(a.ngram, b.ngram) AS ngram, coalesce(a.n, b.n) AS n,
       CAST(a.cnt AS BIGINT) AS cnt_a, CAST(b.cnt AS BIGINT) AS cnt_b,
       CAST(coalesce(b.cnt, 0) - coalesce(a.cnt, 0) AS BIGINT) AS delta
FROM a FULL OUTER JOIN b ON a.ngram = b.ngram
"""

MODEL_FROM_STORED_TOTALS_SQL = STORED_CTES + """
, usable AS (SELECT run_id, n, min(total) AS total FROM totals_lines GROUP BY run_id, n
             HAVING count(DISTINCT total) = 1)
SELECT c.run_id, c.n, c.ngram, CAST(c.cnt AS BIGINT) AS cnt, u.total,
       CAST(c.cnt AS BIGINT) || '/' || u.total AS fraction
FROM run_counts c JOIN usable u ON u.run_id = c.run_id AND u.n = c.n
"""

SCANNED_MODEL_SQL = STORED_CTES + """
, m AS (
  SELECT rec_id, run_id, k AS ngram, n, string_split(v, '/') AS f FROM typed
  WHERE dir_kind = 'model' AND tab > 0
)
SELECT rec_id, run_id, ngram, n, TRY_CAST(f[1] AS BIGINT) AS cnt, TRY_CAST(f[2] AS BIGINT) AS total
FROM m WHERE len(f) = 2 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND regexp_full_match(f[2], '[+-]?[0-9]+')
  AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
"""

STORED_MODEL_CHECK_SQL = SCANNED_MODEL_SQL.replace(
    "SELECT rec_id, run_id, ngram, n, TRY_CAST(f[1] AS BIGINT) AS cnt, TRY_CAST(f[2] AS BIGINT) AS total\nFROM m",
    ", ml AS (SELECT rec_id, run_id, ngram, n, TRY_CAST(f[1] AS BIGINT) AS cnt, "
    "TRY_CAST(f[2] AS BIGINT) AS total\nFROM m") + """)
, tl AS (SELECT run_id, n, count(*) AS lines, max(total) AS total FROM totals_lines GROUP BY run_id, n)
SELECT ml.rec_id, ml.run_id,
  CASE WHEN rc.cnt IS NULL OR rc.cnt <> ml.cnt THEN 'count_mismatch'
       WHEN tl.lines IS NULL OR tl.lines <> 1 OR tl.total <> ml.total THEN 'total_mismatch'
       ELSE 'ok' END AS status
FROM ml LEFT JOIN run_counts rc ON rc.run_id = ml.run_id AND rc.ngram = ml.ngram
LEFT JOIN tl ON tl.run_id = ml.run_id AND tl.n = ml.n
"""

RUN_OUTPUTS_INVENTORY_SQL = STORED_CTES + """
, flagged AS (
  SELECT *, CASE
    WHEN tab = 0 THEN true
    WHEN dir_kind = 'count' THEN iv IS NULL
    WHEN dir_kind = 'totals' THEN iv IS NULL OR ik IS NULL
    WHEN dir_kind = 'model' THEN NOT coalesce(
      len(string_split(v, '/')) = 2
      AND regexp_full_match(string_split(v, '/')[1], '[+-]?[0-9]+')
      AND regexp_full_match(string_split(v, '/')[2], '[+-]?[0-9]+')
      AND TRY_CAST(string_split(v, '/')[1] AS BIGINT) IS NOT NULL
      AND TRY_CAST(string_split(v, '/')[2] AS BIGINT) IS NOT NULL, false)
    ELSE true END AS bad
  FROM typed
)
SELECT run_id, dir_kind, count(*) AS lines, count(DISTINCT part_file) AS part_files,
       CAST(sum(CASE WHEN bad THEN 1 ELSE 0 END) AS BIGINT) AS malformed,
       count(*) - count(DISTINCT value) AS repeated
FROM flagged GROUP BY run_id, dir_kind
"""

TIED_PREDICTIONS_SQL = STORED_CTES + """
, w AS (SELECT prefix, word, max(cnt) AS cnt FROM tri
        WHERE run_id = (SELECT run_id FROM default_run) GROUP BY prefix, word)
, top AS (SELECT prefix, max(cnt) AS top_cnt FROM w GROUP BY prefix)
SELECT w.prefix, top.top_cnt, list_sort(list(w.word)) AS words, min(w.word) AS winner
FROM w JOIN top ON top.prefix = w.prefix AND w.cnt = top.top_cnt
GROUP BY w.prefix, top.top_cnt HAVING count(*) >= 2
"""

REQUEST_COVERAGE_SQL = STORED_CTES + """
, cand AS (SELECT DISTINCT run_id, prefix FROM tri)
, known AS (SELECT DISTINCT run_id FROM model_runs WHERE kind = 'ngram_model')
SELECT r.count_run_id, count(*) AS requests,
  CAST(sum(CASE WHEN regexp_full_match(r.prefix, '[a-z0-9]+ [a-z0-9]+') THEN 1 ELSE 0 END) AS BIGINT) AS valid,
  CAST(sum(CASE WHEN regexp_full_match(r.prefix, '[a-z0-9]+ [a-z0-9]+') AND c.run_id IS NOT NULL
           THEN 1 ELSE 0 END) AS BIGINT) AS answered,
  bool_or(k.run_id IS NOT NULL) AS known
FROM prefix_requests r
LEFT JOIN cand c ON c.run_id = r.count_run_id AND c.prefix = r.prefix
LEFT JOIN known k ON k.run_id = r.count_run_id
GROUP BY r.count_run_id
"""

INVALID_REQUESTS_SQL = r"""
WITH known AS (SELECT DISTINCT run_id FROM model_runs WHERE kind = 'ngram_model')
SELECT request_id, reason FROM (
  SELECT r.request_id, CASE
    WHEN r.prefix IS NULL THEN 'null_prefix'
    WHEN NOT regexp_full_match(r.prefix, '[a-z0-9]+ [a-z0-9]+') THEN 'bad_prefix'
    WHEN k.run_id IS NULL THEN 'unknown_run' END AS reason
  FROM prefix_requests r LEFT JOIN known k ON k.run_id = r.count_run_id
) WHERE reason IS NOT NULL
"""

PATH_NORM = r"regexp_replace(regexp_replace({c}, '^[A-Za-z][A-Za-z0-9+.\-]*://[^/]*', ''), '/+$', '')"


def _norm(c: str) -> str:
    return PATH_NORM.format(c=c)


def _inside(a: str, b: str) -> str:
    return f"({a} = {b} OR starts_with({a}, {b} || '/'))"


LATEST_MODEL_PER_CORPUS_SQL = f"""
WITH ok AS (
  SELECT {_norm('in_dir')} AS in_dir, run_id, submitted_at, {_norm('count_dir')} AS count_dir
  FROM model_runs WHERE kind = 'ngram_model' AND status = 'SUCCEEDED' AND count_dir IS NOT NULL
)
SELECT in_dir, run_id, submitted_at, count_dir, runs FROM (
  SELECT *, row_number() OVER (PARTITION BY in_dir ORDER BY submitted_at DESC, run_id ASC) AS rk,
         count(*) OVER (PARTITION BY in_dir) AS runs
  FROM ok) WHERE rk = 1
"""

REPLAYED_RUNS_SQL = STORED_CTES + f"""
, nw AS (
  SELECT run_id, prefix, {_norm('in_dir')} AS in_dir, {_norm('result_dir')} AS result_dir
  FROM model_runs WHERE kind = 'next_word'
), src AS (
  SELECT nw.run_id, m.run_id AS source_run_id,
         row_number() OVER (PARTITION BY nw.run_id ORDER BY m.submitted_at DESC, m.run_id ASC) AS rk
  FROM nw JOIN model_runs m ON m.kind = 'ngram_model' AND {_norm('m.count_dir')} = nw.in_dir
), ok AS (
  SELECT nw.run_id, src.source_run_id, nw.prefix FROM nw JOIN src ON src.run_id = nw.run_id AND src.rk = 1
  WHERE nw.prefix IS NOT NULL AND nw.result_dir IS NOT NULL
    AND NOT {_inside('nw.result_dir', 'nw.in_dir')} AND NOT {_inside('nw.in_dir', 'nw.result_dir')}
)
SELECT run_id, source_run_id, word, cnt FROM (
  SELECT ok.run_id, ok.source_run_id, t.word, t.cnt,
         row_number() OVER (PARTITION BY ok.run_id ORDER BY t.cnt DESC, t.word ASC) AS rk
  FROM ok JOIN tri t ON t.run_id = ok.source_run_id AND t.prefix = ok.prefix
) WHERE rk = 1
"""

_OUT = ("count_dir", "prob_dir", "final_dir")


def _bad(c: str) -> str:
    return f"({c} IS NULL OR {c} = '')"


def _overlap(a: str, b: str) -> str:
    return f"({_inside(_norm(a), _norm(b))} OR {_inside(_norm(b), _norm(a))})"


VALIDATED_RUN_PATHS_SQL = f"""
SELECT run_id, coalesce(CASE
  WHEN kind = 'ngram_model' THEN
    {_bad('in_dir')} OR {' OR '.join(_bad(c) for c in _OUT)}
    OR {' OR '.join(_overlap(c, 'in_dir') for c in _OUT)}
    OR {_overlap('count_dir', 'prob_dir')} OR {_overlap('count_dir', 'final_dir')}
    OR {_overlap('prob_dir', 'final_dir')}
  WHEN kind = 'next_word' THEN
    {_bad('in_dir')} OR {_bad('result_dir')} OR {_overlap('result_dir', 'in_dir')}
  ELSE true END, true) AS refused
FROM model_runs
"""

_STORED_AFTER_CORPUS = (STORED_CTES.replace("WITH split AS", "split AS", 1)
                        .replace("), counts AS (", "), stored_counts AS (").replace("FROM counts", "FROM stored_counts")
                        .replace("), tri AS (", "), stored_tri AS ("))

UPSERTED_COUNTS_SQL = CORPUS_CTES + ", " + _STORED_AFTER_CORPUS + """
, old AS (SELECT ngram, n, cnt FROM run_counts WHERE run_id = (SELECT run_id FROM default_run))
, new AS (SELECT ngram, n, count(*) AS cnt FROM occ WHERE written_at >= TIMESTAMPTZ '2026-12-01 00:00:00+00'
          GROUP BY ngram, n)
SELECT coalesce(old.ngram, new.ngram) AS ngram, coalesce(old.n, new.n) AS n,
       CAST(coalesce(old.cnt, 0) + coalesce(new.cnt, 0) AS BIGINT) AS cnt
FROM old FULL OUTER JOIN new ON old.ngram = new.ngram
"""

HEAVY_TRIGRAMS_SQL = CORPUS_CTES + """
SELECT ngram, CAST(cnt AS DOUBLE) AS cnt_est FROM counts
WHERE n = 3 AND cnt >= 0.001 * (SELECT sum(cnt) FROM counts WHERE n = 3)
"""

DISTINCT_CONTINUATIONS_SQL = CORPUS_CTES + """
SELECT prefix, CAST(count(*) AS DOUBLE) AS distinct_est FROM tri GROUP BY prefix
"""
