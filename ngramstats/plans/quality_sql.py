"""Reference SQL (DuckDB dialect) for the data-quality reports."""

from ngramstats.plans.corpus_sql import CORPUS_CTES
from ngramstats.plans.stored_sql import PATH_NORM

LINE_STATS_BY_FILE_SQL = CORPUS_CTES + """
, raw AS (SELECT file_id, count(*) AS records, count(DISTINCT line_id) AS line_ids FROM corpus_lines GROUP BY file_id)
, nulls AS (SELECT file_id, count(*) FILTER (WHERE value IS NULL) AS null_values FROM kept GROUP BY file_id)
, ls AS (SELECT file_id, count(*) AS lines, count(*) FILTER (WHERE len(t) >= 3) AS kept_lines,
                sum(len(t)) AS tokens FROM toks GROUP BY file_id)
SELECT n.file_id, r.records, r.line_ids, CAST(n.null_values AS BIGINT) AS null_values,
       CAST(coalesce(ls.lines, 0) AS BIGINT) AS lines, CAST(coalesce(ls.kept_lines, 0) AS BIGINT) AS kept_lines,
       CAST(coalesce(ls.tokens, 0) AS BIGINT) AS tokens,
       n.file_id IN (SELECT file_id FROM corpus_files) AS known
FROM nulls n JOIN raw r USING (file_id) LEFT JOIN ls USING (file_id)
"""

CORPUS_SUMMARY_SQL = CORPUS_CTES + """
, fl AS (SELECT k.file_id, f.corpus, f.file_id IS NULL AS unknown FROM (SELECT DISTINCT file_id FROM kept) k
         LEFT JOIN corpus_files f USING (file_id))
, ls AS (SELECT fl.corpus, count(t.line_id) AS lines,
                count(t.line_id) FILTER (WHERE len(t.t) >= 3) AS kept_lines,
                coalesce(sum(len(t.t)) FILTER (WHERE len(t.t) >= 3), 0) AS tokens
         FROM fl LEFT JOIN toks t USING (file_id) GROUP BY fl.corpus)
, vocab AS (SELECT corpus, count(DISTINCT w) AS vocabulary FROM (
            SELECT fl.corpus, unnest(k.t) AS w FROM klines k JOIN fl USING (file_id)) GROUP BY corpus)
, allc AS (SELECT corpus, count(*) AS files FROM corpus_files GROUP BY corpus
           UNION ALL
           SELECT NULL, count(*) FROM fl WHERE unknown HAVING count(*) > 0)
SELECT a.corpus, a.files, CAST(coalesce(ls.lines, 0) AS BIGINT) AS lines,
       CAST(coalesce(ls.kept_lines, 0) AS BIGINT) AS kept_lines, CAST(coalesce(ls.tokens, 0) AS BIGINT) AS tokens,
       CAST(coalesce(v.vocabulary, 0) AS BIGINT) AS vocabulary
FROM allc a LEFT JOIN ls ON ls.corpus IS NOT DISTINCT FROM a.corpus
LEFT JOIN vocab v ON v.corpus IS NOT DISTINCT FROM a.corpus
"""

LINE_LENGTH_HISTOGRAM_SQL = CORPUS_CTES + """
SELECT CAST(len(t) AS INTEGER) AS n_tokens, count(*) AS lines, len(t) >= 3 AS kept FROM toks GROUP BY len(t)
"""

NON_ASCII_LINES_SQL = CORPUS_CTES + """
SELECT line_id, line_idx, CAST(length(line) - length(regexp_replace(line, '[^\\x00-\\x7F]', '', 'g')) AS INTEGER)
       AS non_ascii, CAST(len(t) AS INTEGER) AS n_tokens
FROM toks WHERE regexp_matches(line, '[^\\x00-\\x7F]')
"""

DUPLICATE_LINE_REPORT_SQL = """
SELECT line_id, count(*) AS copies,
       count(DISTINCT (line_id, file_id, line_no, value, written_at, read_at)) = 1 AS identical,
       min(read_at) AS first_read_at, max(read_at) AS last_read_at
FROM corpus_lines GROUP BY line_id HAVING count(*) > 1
"""

ORPHAN_LINES_SQL = """
SELECT file_id, count(DISTINCT line_id) AS line_ids, min(written_at) AS first_written_at,
       max(written_at) AS last_written_at
FROM corpus_lines WHERE file_id NOT IN (SELECT file_id FROM corpus_files) GROUP BY file_id
"""

LATE_LINE_REPORT_SQL = CORPUS_CTES + """
, arr AS (SELECT line_id, min(read_at) AS arrival FROM corpus_lines GROUP BY line_id)
, d AS (SELECT k.line_id, k.file_id, k.written_at, epoch_us(a.arrival) - epoch_us(k.written_at) AS delay_us
        FROM kept k JOIN arr a USING (line_id))
SELECT line_id, file_id, written_at, delay_us, CASE WHEN delay_us < 0 THEN 'early' ELSE 'late' END AS status
FROM d WHERE delay_us > 3600000000 OR delay_us < 0
"""

REPEATED_LINES_SQL = CORPUS_CTES + """
SELECT array_to_string(t, ' ') AS form, count(DISTINCT file_id) AS files, count(*) AS lines
FROM klines GROUP BY form HAVING count(DISTINCT file_id) >= 3
"""

FILE_COMPLETENESS_SQL = CORPUS_CTES + """
, pos AS (SELECT file_id, line_no, count(*) AS c FROM kept GROUP BY file_id, line_no)
, pf AS (SELECT file_id, sum(c) AS records, max(line_no) AS max_line_no,
                count(*) FILTER (WHERE line_no >= 1) AS in_range, count(*) FILTER (WHERE c >= 2) AS clashes
         FROM pos GROUP BY file_id)
, ids AS (SELECT file_id FROM corpus_files UNION SELECT file_id FROM pf)
SELECT i.file_id, CAST(coalesce(pf.records, 0) AS BIGINT) AS records, CAST(pf.max_line_no AS INTEGER) AS max_line_no,
       CAST(coalesce(greatest(pf.max_line_no, 0) - pf.in_range, 0) AS BIGINT) AS missing,
       CAST(coalesce(pf.clashes, 0) AS BIGINT) AS clashes,
       i.file_id IN (SELECT file_id FROM corpus_files) AS registered
FROM ids i LEFT JOIN pf USING (file_id)
"""

DUPLICATE_FILE_PATHS_SQL = f"""
WITH f AS (SELECT file_id, corpus,
  translate({PATH_NORM.format(c='path')}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS norm_path
  FROM corpus_files)
SELECT norm_path, count(DISTINCT file_id) AS files, list_sort(list(DISTINCT file_id)) AS file_ids,
       count(DISTINCT corpus) AS corpora
FROM f GROUP BY norm_path HAVING count(DISTINCT file_id) >= 2
"""

HOT_PREFIXES_DAILY_SQL = r"""
WITH r AS (
  SELECT CAST(timezone('UTC', requested_at) AS DATE) AS day,
    translate(regexp_replace(regexp_replace(prefix, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[\x00-\x20]+', ' ', 'g'),
              'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS prefix_key,
    requested_by
  FROM prefix_requests WHERE prefix IS NOT NULL
), g AS (
  SELECT day, prefix_key, count(*) AS requests, count(DISTINCT requested_by) AS requesters
  FROM r WHERE prefix_key <> '' GROUP BY day, prefix_key
)
SELECT day, prefix_key, requests, requesters, rank FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY requests DESC, prefix_key ASC) AS INTEGER) AS rank
  FROM g) WHERE rank <= 10
"""

PREFIX_REQUEST_RATE_SQL = r"""
WITH r AS (
  SELECT time_bucket(INTERVAL 10 MINUTE, CAST(timezone('UTC', requested_at) AS TIMESTAMP)) AS window_start,
    translate(regexp_replace(regexp_replace(prefix, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[\x00-\x20]+', ' ', 'g'),
              'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS prefix_key,
    requested_by
  FROM prefix_requests
)
SELECT window_start, prefix_key, count(*) AS requests, count(DISTINCT requested_by) AS requesters
FROM r GROUP BY window_start, prefix_key
"""
