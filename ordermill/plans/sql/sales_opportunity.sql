-- Customers in seven phone codes with no orders and above-average positive balances, per code.
WITH c AS (
  SELECT c_custkey, c_acctbal, substring(c_phone, 1, 2) AS cntrycode FROM dss_customer
  WHERE substring(c_phone, 1, 2) IN ('13', '31', '23', '29', '30', '18', '17') AND c_acctbal IS NOT NULL
), s AS (
  SELECT sum(c_acctbal) AS total, count(*) AS n FROM c WHERE c_acctbal > 0.00
)
SELECT cntrycode, CAST(count(*) AS BIGINT) AS numcust, CAST(sum(c_acctbal) AS DECIMAL(38,2)) AS totacctbal
FROM c, s
WHERE c_acctbal * s.n > s.total
  AND NOT EXISTS (SELECT 1 FROM dss_orders WHERE o_custkey = c_custkey)
GROUP BY cntrycode
ORDER BY cntrycode
