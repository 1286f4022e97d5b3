-- Per dump file: blank, CRLF, unterminated, short, long and repeated lines, longest line.
WITH a AS (
  SELECT regexp_extract(file_name, '^(.*)/[^/]*$', 1) AS batch,
         regexp_replace(regexp_extract(file_name, '([^/]*)$', 1), '\.tbl$', '') AS table_name,
         line_no, line, regexp_replace(line, chr(13) || '$', '') AS body
  FROM dump_lines
), b AS (
  SELECT *, CASE WHEN body = '' THEN 0 ELSE len(string_split(regexp_replace(body, '\|$', ''), '|')) END AS n,
         CASE table_name WHEN 'region' THEN 3 WHEN 'nation' THEN 4 WHEN 'part' THEN 9 WHEN 'supplier' THEN 7
           WHEN 'partsupp' THEN 5 WHEN 'customer' THEN 8 WHEN 'orders' THEN 9 WHEN 'lineitem' THEN 16 END AS expected
  FROM a
)
SELECT batch, table_name,
       CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE body = '') AS BIGINT) AS blank_lines,
       CAST(count(*) FILTER (WHERE suffix(line, chr(13))) AS BIGINT) AS crlf_lines,
       CAST(count(*) FILTER (WHERE body <> '' AND NOT suffix(body, '|')) AS BIGINT) AS no_closing_pipe,
       CAST(count(*) FILTER (WHERE body <> '' AND n < expected) AS BIGINT) AS short_rows,
       CAST(count(*) FILTER (WHERE body <> '' AND n > expected) AS BIGINT) AS long_rows,
       CAST(count(*) - count(DISTINCT line_no) AS BIGINT) AS repeated_lines,
       CAST(max(length(body)) AS INTEGER) AS max_line_chars
FROM b
GROUP BY batch, table_name
