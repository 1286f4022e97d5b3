-- Yearly revenue of Brand#23 MED BOX lines below a fifth of their part's mean quantity.
WITH lines AS (
  SELECT l_partkey, l_quantity, l_extendedprice
  FROM dss_lineitem JOIN dss_part ON p_partkey = l_partkey
  WHERE p_brand = 'Brand#23' AND p_container = 'MED BOX'
), per_part AS (
  SELECT l_partkey AS a_partkey, sum(l_quantity) AS qty_sum, count(*) AS qty_n FROM lines GROUP BY l_partkey
)
SELECT CAST(sum(l_extendedprice) AS DOUBLE) / 7.0 AS avg_yearly
FROM lines JOIN per_part ON a_partkey = l_partkey
WHERE l_quantity * 5 * qty_n < qty_sum
