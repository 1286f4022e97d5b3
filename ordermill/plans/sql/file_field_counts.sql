-- Lines per dump file and field count, with the field count of the file's line 1 as width.
WITH a AS (
  SELECT regexp_extract(file_name, '^(.*)/[^/]*$', 1) AS batch,
         regexp_replace(regexp_extract(file_name, '([^/]*)$', 1), '\.tbl$', '') AS table_name,
         line_no, regexp_replace(line, chr(13) || '$', '') AS body
  FROM dump_lines
), b AS (
  SELECT *, CASE WHEN body = '' THEN 0 ELSE len(string_split(regexp_replace(body, '\|$', ''), '|')) END AS n
  FROM a
), w AS (
  SELECT batch, table_name, max(n) AS width FROM b WHERE line_no = 1 GROUP BY batch, table_name
)
SELECT b.batch, b.table_name, CAST(b.n AS INTEGER) AS n_fields, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(w.width AS INTEGER) AS width
FROM b JOIN w USING (batch, table_name)
GROUP BY b.batch, b.table_name, b.n, w.width
