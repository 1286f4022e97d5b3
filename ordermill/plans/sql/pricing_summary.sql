-- Totals and averages of shipped lines per return flag and line status (delta 90 days).
SELECT l_returnflag, l_linestatus,
       CAST(sum(l_quantity) AS DECIMAL(38,2)) AS sum_qty,
       CAST(sum(l_extendedprice) AS DECIMAL(38,2)) AS sum_base_price,
       CAST(sum(l_extendedprice * (1 - l_discount)) AS DECIMAL(38,4)) AS sum_disc_price,
       CAST(sum(CAST(l_extendedprice * (1 - l_discount) AS DECIMAL(38,4)) * (1 + l_tax)) AS DECIMAL(38,6)) AS sum_charge,
       CAST(sum(l_quantity) AS DOUBLE) / count(l_quantity) AS avg_qty,
       CAST(sum(l_extendedprice) AS DOUBLE) / count(l_extendedprice) AS avg_price,
       CAST(sum(l_discount) AS DOUBLE) / count(l_discount) AS avg_disc,
       CAST(count(*) AS BIGINT) AS count_order
FROM dss_lineitem
WHERE l_shipdate <= DATE '1998-09-02'
GROUP BY l_returnflag, l_linestatus
ORDER BY l_returnflag, l_linestatus
