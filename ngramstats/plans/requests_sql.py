"""Reference SQL (DuckDB dialect) for the answer index and the jobs over next-word requests."""

from ngramstats.plans.stored_sql import LATEST_MODEL_PER_CORPUS_SQL, PATH_NORM, STORED_CTES

ANSWER_INDEX_SQL = STORED_CTES + """
SELECT run_id, prefix, word, cnt, CAST(row_number() OVER (PARTITION BY run_id, prefix ORDER BY cnt DESC, word) AS INTEGER) AS rank
FROM (SELECT run_id, prefix, word, max(cnt) AS cnt FROM tri GROUP BY run_id, prefix, word)
"""

CHANGED_ANSWERS_SQL = STORED_CTES + f"""
, best AS (
  SELECT run_id, prefix, word FROM tri QUALIFY row_number() OVER (PARTITION BY run_id, prefix ORDER BY cnt DESC, word) = 1
), newest AS ({LATEST_MODEL_PER_CORPUS_SQL})
SELECT r.request_id, n.run_id AS new_run_id, o.word AS old_word, w.word AS new_word
FROM prefix_requests r JOIN model_runs m ON m.run_id = r.count_run_id AND m.kind = 'ngram_model'
JOIN newest n ON n.in_dir = {PATH_NORM.format(c='m.in_dir')} AND n.run_id <> m.run_id
LEFT JOIN best o ON o.run_id = m.run_id AND o.prefix = r.prefix
LEFT JOIN best w ON w.run_id = n.run_id AND w.prefix = r.prefix
WHERE o.word IS DISTINCT FROM w.word
"""

CORRECTED_REQUESTS_SQL = STORED_CTES + """
, typed_words AS (
  SELECT request_id, count_run_id AS run_id, regexp_extract_all(lower(regexp_replace(prefix, '[^a-zA-Z0-9]', ' ', 'g')), '[a-z0-9]+') AS t
  FROM prefix_requests WHERE prefix IS NOT NULL
), asked AS (
  SELECT request_id, run_id, t[-2] AS a, t[-1] AS b FROM typed_words WHERE len(t) >= 2
), known AS (
  SELECT DISTINCT run_id, unnest(string_split(ngram, ' ')) AS word FROM counts
), mistyped AS (
  SELECT * FROM asked WHERE (run_id, a) NOT IN (SELECT (run_id, word) FROM known) OR (run_id, b) NOT IN (SELECT (run_id, word) FROM known)
)
SELECT request_id, prefix AS meant, word, cnt
FROM mistyped JOIN tri ON tri.run_id = mistyped.run_id AND levenshtein(prefix, a || ' ' || b) = 1
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY cnt DESC, prefix || ' ' || word) = 1
"""
