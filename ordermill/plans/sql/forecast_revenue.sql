-- Revenue from 1994 lines with discount 0.05-0.07 and quantity below 24.
SELECT CAST(sum(l_extendedprice * l_discount) AS DECIMAL(38,4)) AS revenue
FROM dss_lineitem
WHERE l_shipdate >= DATE '1994-01-01' AND l_shipdate < DATE '1995-01-01'
  AND l_discount BETWEEN 0.05 AND 0.07 AND l_quantity < 24
