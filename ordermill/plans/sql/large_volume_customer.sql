-- The hundred largest orders with more than 250 units, with their customers.
WITH big AS (
  SELECT l_orderkey, CAST(sum(l_quantity) AS DECIMAL(38,2)) AS sum_qty
  FROM dss_lineitem GROUP BY l_orderkey HAVING sum(l_quantity) > 250
)
SELECT c_name, c_custkey, o_orderkey, o_orderdate, o_totalprice, CAST(sum(sum_qty) AS DECIMAL(38,2)) AS sum_qty
FROM big JOIN dss_orders ON o_orderkey = l_orderkey JOIN dss_customer ON c_custkey = o_custkey
GROUP BY c_name, c_custkey, o_orderkey, o_orderdate, o_totalprice
ORDER BY o_totalprice DESC, o_orderdate, o_orderkey
LIMIT 100
