-- Per table: rows, distinct keys, repeated-key rows, exact repeat rows and conflicting keys.
WITH t AS (
  SELECT 'dss_region' AS table_name, [r_regionkey] AS k, to_json(r) AS body FROM dss_region r
  UNION ALL SELECT 'dss_nation', [n_nationkey], to_json(n) FROM dss_nation n
  UNION ALL SELECT 'dss_supplier', [s_suppkey], to_json(s) FROM dss_supplier s
  UNION ALL SELECT 'dss_part', [p_partkey], to_json(p) FROM dss_part p
  UNION ALL SELECT 'dss_partsupp', [ps_partkey, ps_suppkey], to_json(ps) FROM dss_partsupp ps
  UNION ALL SELECT 'dss_customer', [c_custkey], to_json(c) FROM dss_customer c
  UNION ALL SELECT 'dss_orders', [o_orderkey], to_json(o) FROM dss_orders o
  UNION ALL SELECT 'dss_lineitem', [l_orderkey, l_linenumber], to_json(l) FROM dss_lineitem l
), per_key AS (
  SELECT table_name, k, count(*) AS n, count(DISTINCT body) AS versions FROM t GROUP BY table_name, k
)
SELECT table_name, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_keys,
       CAST(sum(n) - count(*) AS BIGINT) AS repeated_key_rows,
       CAST(sum(n) - sum(versions) AS BIGINT) AS exact_repeat_rows,
       CAST(count(*) FILTER (WHERE versions > 1) AS BIGINT) AS conflicting_keys
FROM per_key GROUP BY table_name
