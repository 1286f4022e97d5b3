-- Per dump file: arrival, first arrival of any later batch, and whether and how late it came.
WITH files AS (
  SELECT regexp_extract(file_name, '^(.*)/[^/]*$', 1) AS batch,
         regexp_replace(regexp_extract(file_name, '([^/]*)$', 1), '\.tbl$', '') AS table_name,
         min(arrived_at) AS arrived_at
  FROM dump_lines GROUP BY file_name
), bounds AS (
  SELECT b.batch, (SELECT min(f2.arrived_at) FROM files f2 WHERE f2.batch > b.batch) AS later_first
  FROM (SELECT DISTINCT batch FROM files) b
)
SELECT f.batch, f.table_name, f.arrived_at, later_first AS later_batches_first_arrival,
       coalesce(f.arrived_at > later_first, false) AS late,
       CASE WHEN f.arrived_at > later_first
            THEN (epoch_us(f.arrived_at) - epoch_us(later_first)) / 3.6e9 ELSE 0.0 END AS hours_late
FROM files f JOIN bounds USING (batch)
