"""Reference SQL (DuckDB dialect) for the count history."""

COUNT_HISTORY_SQL = r"""
WITH read AS (
  SELECT line_id, value, read_at, CAST(read_at AT TIME ZONE 'UTC' AS DATE) AS day FROM corpus_lines
), days AS (
  SELECT DISTINCT line_id, day FROM read
), kept AS (
  SELECT d.line_id, d.day, r.value FROM days d JOIN read r ON r.line_id = d.line_id AND r.day <= d.day
  QUALIFY row_number() OVER (PARTITION BY d.line_id, d.day ORDER BY r.read_at DESC, r.value ASC NULLS LAST) = 1
), texts AS (
  SELECT day, value, 1 AS sign FROM kept
  UNION ALL
  SELECT day, lag(value) OVER (PARTITION BY line_id ORDER BY day), -1 FROM kept
), toks AS (
  SELECT day, sign, regexp_extract_all(lower(regexp_replace(line, '[^a-zA-Z0-9]', ' ', 'g')), '[a-z0-9]+') AS t
  FROM (SELECT day, sign, unnest(string_split_regex(value, '\r\n|\r|\n')) AS line FROM texts WHERE value IS NOT NULL)
), changes AS (
  SELECT day, array_to_string(t[pos : pos + n - 1], ' ') AS ngram, n, sum(sign) AS delta
  FROM (SELECT *, unnest(range(1, len(t) - n + 2)) AS pos FROM toks, (VALUES (1), (2), (3)) v(n) WHERE len(t) >= 3)
  GROUP BY ALL HAVING sum(sign) <> 0
)
SELECT day AS read_day, ngram, CAST(n AS INTEGER) AS n, CAST(sum(delta) OVER (PARTITION BY ngram, n ORDER BY day) AS BIGINT) AS cnt
FROM changes
"""
