-- Non-blank order-line dump lines as 16 positional text columns.
WITH a AS (
  SELECT regexp_extract(file_name, '^(.*)/[^/]*$', 1) AS batch, line_no,
         string_split(regexp_replace(regexp_replace(line, chr(13) || '$', ''), '\|$', ''), '|') AS f
  FROM dump_lines
  WHERE suffix(file_name, '/lineitem.tbl') AND regexp_replace(line, chr(13) || '$', '') <> ''
)
SELECT batch, line_no,
       f[1] AS col_0,
       f[2] AS col_1,
       f[3] AS col_2,
       f[4] AS col_3,
       f[5] AS col_4,
       f[6] AS col_5,
       f[7] AS col_6,
       f[8] AS col_7,
       f[9] AS col_8,
       f[10] AS col_9,
       f[11] AS col_10,
       f[12] AS col_11,
       f[13] AS col_12,
       f[14] AS col_13,
       f[15] AS col_14,
       f[16] AS col_15
FROM a
