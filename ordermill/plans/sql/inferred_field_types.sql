-- Per dump file and field position, the narrowest type that every non-empty value parses as.
WITH a AS (
  SELECT regexp_extract(file_name, '^(.*)/[^/]*$', 1) AS batch,
         regexp_replace(regexp_extract(file_name, '([^/]*)$', 1), '\.tbl$', '') AS table_name,
         string_split(regexp_replace(regexp_replace(line, chr(13) || '$', ''), '\|$', ''), '|') AS f
  FROM dump_lines WHERE regexp_replace(line, chr(13) || '$', '') <> ''
), cells AS (
  SELECT batch, table_name, unnest(range(len(f))) AS idx, unnest(f) AS v FROM a
), coded AS (
  SELECT batch, table_name, idx,
         CASE WHEN v = '' THEN NULL
              WHEN regexp_full_match(v, '-?[0-9]+') AND TRY_CAST(v AS INTEGER) IS NOT NULL THEN 0
              WHEN regexp_full_match(v, '-?[0-9]+') AND TRY_CAST(v AS BIGINT) IS NOT NULL THEN 1
              WHEN regexp_full_match(v, '-?[0-9]+(\.[0-9]+)?') THEN 2
              WHEN regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(v AS DATE) IS NOT NULL THEN 3
              ELSE 4 END AS code
  FROM cells
), agg AS (
  SELECT batch, table_name, idx, min(code) AS lo, max(code) AS hi FROM coded GROUP BY ALL
)
SELECT batch, table_name, CAST(idx AS INTEGER) AS field_index,
       CASE WHEN hi IS NULL THEN 'string' WHEN hi = 0 THEN 'int' WHEN hi = 1 THEN 'bigint'
            WHEN hi = 2 THEN 'decimal' WHEN hi = 3 AND lo = 3 THEN 'date' ELSE 'string' END AS inferred_type
FROM agg
