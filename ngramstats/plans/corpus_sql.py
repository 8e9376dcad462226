"""Reference SQL (DuckDB dialect) for the corpus jobs.

Each constant states what one job returns over tables registered as views
under their own names; the test suite runs them in DuckDB and compares the
results with the Spark jobs. ``CORPUS_CTES`` is the shared definition of
kept records, physical lines, tokens and n-gram occurrences.
"""

CORPUS_CTES = r"""
WITH kept AS (
  SELECT * FROM corpus_lines
  QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY read_at DESC, value ASC NULLS LAST) = 1
), recs AS (
  SELECT line_id, file_id, line_no, written_at, string_split_regex(value, '\r\n|\r|\n') AS p
  FROM kept WHERE value IS NOT NULL
), lines AS (
  SELECT line_id, file_id, line_no, written_at, CAST(i AS INTEGER) AS line_idx, p[i] AS line
  FROM (SELECT *, unnest(range(1, len(p) + CASE WHEN p[len(p)] = '' THEN 0 ELSE 1 END)) AS i FROM recs)
), toks AS (
  SELECT *, regexp_extract_all(lower(regexp_replace(line, '[^a-zA-Z0-9]', ' ', 'g')), '[a-z0-9]+') AS t
  FROM lines
), klines AS (
  SELECT * FROM toks WHERE len(t) >= 3
), occ AS (
  SELECT line_id, line_idx, file_id, written_at, CAST(n AS INTEGER) AS n, CAST(pos AS INTEGER) AS pos,
         array_to_string(t[pos : pos + n - 1], ' ') AS ngram
  FROM (SELECT *, unnest(range(1, len(t) - n + 2)) AS pos FROM klines, (VALUES (1), (2), (3)) v(n))
), counts AS (
  SELECT n, ngram, count(*) AS cnt FROM occ GROUP BY n, ngram
), tri AS (
  SELECT split_part(ngram, ' ', 1) || ' ' || split_part(ngram, ' ', 2) AS prefix,
         split_part(ngram, ' ', 3) AS word, cnt
  FROM counts WHERE n = 3
)
"""

INGESTED_LINES_SQL = CORPUS_CTES + """
SELECT line_id, line_idx, file_id, line_no, line FROM lines
"""

NORMALIZED_LINES_SQL = CORPUS_CTES + """
SELECT line_id, line_idx, lower(trim(regexp_replace(line, '[^a-zA-Z0-9]', ' ', 'g'), ' ')) AS norm FROM lines
"""

LINE_TOKENS_SQL = CORPUS_CTES + """
SELECT line_id, line_idx, CAST(pos AS INTEGER) AS pos, t[pos] AS token
FROM (SELECT line_id, line_idx, t, unnest(range(1, len(t) + 1)) AS pos FROM toks)
"""

KEPT_LINE_LENGTHS_SQL = CORPUS_CTES + """
SELECT line_id, line_idx, CAST(len(t) AS INTEGER) AS n_tokens FROM klines
"""

NGRAM_OCCURRENCES_SQL = CORPUS_CTES + """
SELECT line_id, line_idx, n, pos, ngram FROM occ
"""

NGRAM_COUNTS_SQL = CORPUS_CTES + """
SELECT n, ngram, cnt FROM counts
"""

ORDER_TOTALS_SQL = CORPUS_CTES + """
SELECT n, CAST(sum(cnt) AS BIGINT) AS total FROM counts GROUP BY n
"""

NGRAM_MODEL_SQL = CORPUS_CTES + """
, totals AS (SELECT n, CAST(sum(cnt) AS BIGINT) AS total FROM counts GROUP BY n)
SELECT n, ngram, cnt, total, cnt || '/' || total AS fraction FROM counts JOIN totals USING (n)
"""

MODEL_INVARIANT_SQL = CORPUS_CTES + """
, agg AS (
  SELECT count(*) AS k, coalesce(sum(len(t)), 0) AS s FROM klines
)
SELECT CAST(k AS BIGINT) AS kept_lines, CAST(s AS BIGINT) AS total_1,
       CAST(s - k AS BIGINT) AS total_2, CAST(s - 2 * k AS BIGINT) AS total_3,
       (s - (s - k) = k AND (s - k) - (s - 2 * k) = k) AS holds
FROM agg
"""

SORTED_COUNT_EXPORT_SQL = CORPUS_CTES + """
SELECT CAST(row_number() OVER (ORDER BY ngram) AS BIGINT) AS seq,
       ngram || chr(9) || cnt AS line
FROM counts
"""

DOCUMENT_CTES = r"""
WITH recs AS (
  SELECT doc_id, string_split_regex(text, '\r\n|\r|\n') AS p FROM documents WHERE text IS NOT NULL
), lines AS (
  SELECT doc_id, p[i] AS line
  FROM (SELECT *, unnest(range(1, len(p) + CASE WHEN p[len(p)] = '' THEN 0 ELSE 1 END)) AS i FROM recs)
), klines AS (
  SELECT * FROM (
    SELECT regexp_extract_all(lower(regexp_replace(line, '[^a-zA-Z0-9]', ' ', 'g')), '[a-z0-9]+') AS t
    FROM lines) WHERE len(t) >= 3
), occ AS (
  SELECT CAST(n AS INTEGER) AS n, array_to_string(t[pos : pos + n - 1], ' ') AS ngram
  FROM (SELECT *, unnest(range(1, len(t) - n + 2)) AS pos FROM klines, (VALUES (1), (2), (3)) v(n))
), counts AS (
  SELECT n, ngram, count(*) AS cnt FROM occ GROUP BY n, ngram
)
"""

DOCUMENTS_MODEL_SQL = DOCUMENT_CTES + """
, totals AS (SELECT n, CAST(sum(cnt) AS BIGINT) AS total FROM counts GROUP BY n)
SELECT n, ngram, cnt, total, cnt || '/' || total AS fraction FROM counts JOIN totals USING (n)
"""

DOCUMENTS_NEXT_WORD_SQL = DOCUMENT_CTES + """
SELECT split_part(ngram, ' ', 3) AS word, cnt FROM counts
WHERE n = 3 AND split_part(ngram, ' ', 1) || ' ' || split_part(ngram, ' ', 2) = 'of the'
ORDER BY cnt DESC, word ASC LIMIT 1
"""

CORPUS_NEXT_WORD_SQL = CORPUS_CTES + """
SELECT word, cnt FROM tri WHERE prefix = 'of the' ORDER BY cnt DESC, word ASC LIMIT 1
"""

HOURLY_TRIGRAM_COUNTS_SQL = CORPUS_CTES + """
SELECT CAST(date_trunc('hour', timezone('UTC', written_at)) AS TIMESTAMP) AS window_start, ngram, count(*) AS cnt
FROM occ WHERE n = 3 GROUP BY ALL
"""

UNIGRAMS_SQL = CORPUS_CTES + """
SELECT line_id, line_idx, pos, ngram FROM occ WHERE n = 1
"""

BIGRAMS_SQL = CORPUS_CTES + """
SELECT line_id, line_idx, pos, ngram FROM occ WHERE n = 2
"""

TRIGRAMS_SQL = CORPUS_CTES + """
SELECT line_id, line_idx, pos, ngram FROM occ WHERE n = 3
"""

NGRAM_ORDERS_SQL = CORPUS_CTES + """
SELECT ngram, CAST(len(string_split(ngram, ' ')) AS INTEGER) AS n FROM counts
"""

ATTACHED_TOTALS_SQL = CORPUS_CTES + """
, totals AS (SELECT n, CAST(sum(cnt) AS BIGINT) AS total FROM counts GROUP BY n)
SELECT n, ngram, cnt, total FROM counts JOIN totals USING (n)
"""

FORMATTED_FRACTIONS_SQL = CORPUS_CTES + """
, totals AS (SELECT n, CAST(sum(cnt) AS BIGINT) AS total FROM counts GROUP BY n)
SELECT ngram, cnt || '/' || total AS fraction FROM counts JOIN totals USING (n)
"""

SORTED_COUNTS_SQL = CORPUS_CTES + """
SELECT CAST(row_number() OVER (ORDER BY ngram) AS BIGINT) AS seq, ngram, cnt FROM counts
"""

PREFIX_TRIGRAMS_SQL = CORPUS_CTES + """
SELECT prefix || ' ' || word AS ngram, cnt FROM tri WHERE prefix = 'of the'
"""

PREFIX_CONTINUATION_WORDS_SQL = CORPUS_CTES + """
SELECT word, cnt FROM tri WHERE prefix = 'of the'
"""

TEXT_LINES_SQL = CORPUS_CTES + """
SELECT line FROM lines
"""

COUNT_TRIPLES_SQL = CORPUS_CTES + """
SELECT ngram, n, cnt FROM counts
"""
