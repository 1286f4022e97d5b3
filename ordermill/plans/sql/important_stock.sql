-- Parts whose DORMANTH stock value exceeds 0.3 / (supplier count) of the nation's total.
WITH stock AS (
  SELECT ps_partkey, ps_supplycost * ps_availqty AS v
  FROM dss_partsupp, dss_supplier, dss_nation
  WHERE ps_suppkey = s_suppkey AND s_nationkey = n_nationkey AND n_name = 'DORMANTH'
), per_part AS (
  SELECT ps_partkey, CAST(sum(v) AS DECIMAL(38,2)) AS value FROM stock GROUP BY ps_partkey
)
SELECT ps_partkey, value FROM per_part
WHERE value * (SELECT count(*) FROM dss_supplier) * 10 > (SELECT sum(v) FROM stock) * 3
ORDER BY value DESC, ps_partkey
