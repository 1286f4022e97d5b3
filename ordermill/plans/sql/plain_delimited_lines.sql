-- Every dump line with CR and one closing '|' removed and each '|' replaced by ','.
SELECT regexp_extract(file_name, '^(.*)/[^/]*$', 1) AS batch,
       regexp_replace(regexp_extract(file_name, '([^/]*)$', 1), '\.tbl$', '') AS table_name,
       line_no,
       replace(regexp_replace(regexp_replace(line, chr(13) || '$', ''), '\|$', ''), '|', ',') AS line
FROM dump_lines
