-- Non-blank order-line dump lines, each field cast exactly to its declared type or NULL.
WITH a AS (
  SELECT regexp_extract(file_name, '^(.*)/[^/]*$', 1) AS batch, line_no,
         string_split(regexp_replace(regexp_replace(line, chr(13) || '$', ''), '\|$', ''), '|') AS f
  FROM dump_lines
  WHERE suffix(file_name, '/lineitem.tbl') AND regexp_replace(line, chr(13) || '$', '') <> ''
)
SELECT batch, line_no,
       CASE WHEN regexp_full_match(NULLIF(f[1], ''), '-?[0-9]+') THEN TRY_CAST(NULLIF(f[1], '') AS BIGINT) END AS l_orderkey,
       CASE WHEN regexp_full_match(NULLIF(f[2], ''), '-?[0-9]+') THEN TRY_CAST(NULLIF(f[2], '') AS BIGINT) END AS l_partkey,
       CASE WHEN regexp_full_match(NULLIF(f[3], ''), '-?[0-9]+') THEN TRY_CAST(NULLIF(f[3], '') AS BIGINT) END AS l_suppkey,
       CASE WHEN regexp_full_match(NULLIF(f[4], ''), '-?[0-9]+') THEN TRY_CAST(NULLIF(f[4], '') AS INTEGER) END AS l_linenumber,
       CASE WHEN regexp_full_match(NULLIF(f[5], ''), '-?[0-9]{1,13}(\.[0-9]{1,2})?') THEN CAST(NULLIF(f[5], '') AS DECIMAL(15,2)) END AS l_quantity,
       CASE WHEN regexp_full_match(NULLIF(f[6], ''), '-?[0-9]{1,13}(\.[0-9]{1,2})?') THEN CAST(NULLIF(f[6], '') AS DECIMAL(15,2)) END AS l_extendedprice,
       CASE WHEN regexp_full_match(NULLIF(f[7], ''), '-?[0-9]{1,13}(\.[0-9]{1,2})?') THEN CAST(NULLIF(f[7], '') AS DECIMAL(15,2)) END AS l_discount,
       CASE WHEN regexp_full_match(NULLIF(f[8], ''), '-?[0-9]{1,13}(\.[0-9]{1,2})?') THEN CAST(NULLIF(f[8], '') AS DECIMAL(15,2)) END AS l_tax,
       NULLIF(f[9], '') AS l_returnflag,
       NULLIF(f[10], '') AS l_linestatus,
       CASE WHEN regexp_full_match(NULLIF(f[11], ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(NULLIF(f[11], '') AS DATE) END AS l_shipdate,
       CASE WHEN regexp_full_match(NULLIF(f[12], ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(NULLIF(f[12], '') AS DATE) END AS l_commitdate,
       CASE WHEN regexp_full_match(NULLIF(f[13], ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(NULLIF(f[13], '') AS DATE) END AS l_receiptdate,
       NULLIF(f[14], '') AS l_shipinstruct,
       NULLIF(f[15], '') AS l_shipmode,
       NULLIF(f[16], '') AS l_comment
FROM a
