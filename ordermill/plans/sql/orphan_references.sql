-- Per join relationship: child rows and child rows whose non-NULL key matches no parent.
SELECT 'dss_nation.n_regionkey->dss_region' AS relation, CAST(count(*) AS BIGINT) AS child_rows,
  CAST(count(*) FILTER (WHERE n_regionkey IS NOT NULL AND n_regionkey NOT IN (SELECT r_regionkey FROM dss_region WHERE r_regionkey IS NOT NULL)) AS BIGINT) AS orphan_rows FROM dss_nation
UNION ALL SELECT 'dss_supplier.s_nationkey->dss_nation', count(*),
  count(*) FILTER (WHERE s_nationkey IS NOT NULL AND s_nationkey NOT IN (SELECT n_nationkey FROM dss_nation WHERE n_nationkey IS NOT NULL)) FROM dss_supplier
UNION ALL SELECT 'dss_customer.c_nationkey->dss_nation', count(*),
  count(*) FILTER (WHERE c_nationkey IS NOT NULL AND c_nationkey NOT IN (SELECT n_nationkey FROM dss_nation WHERE n_nationkey IS NOT NULL)) FROM dss_customer
UNION ALL SELECT 'dss_partsupp.ps_partkey->dss_part', count(*),
  count(*) FILTER (WHERE ps_partkey IS NOT NULL AND ps_partkey NOT IN (SELECT p_partkey FROM dss_part WHERE p_partkey IS NOT NULL)) FROM dss_partsupp
UNION ALL SELECT 'dss_partsupp.ps_suppkey->dss_supplier', count(*),
  count(*) FILTER (WHERE ps_suppkey IS NOT NULL AND ps_suppkey NOT IN (SELECT s_suppkey FROM dss_supplier WHERE s_suppkey IS NOT NULL)) FROM dss_partsupp
UNION ALL SELECT 'dss_orders.o_custkey->dss_customer', count(*),
  count(*) FILTER (WHERE o_custkey IS NOT NULL AND o_custkey NOT IN (SELECT c_custkey FROM dss_customer WHERE c_custkey IS NOT NULL)) FROM dss_orders
UNION ALL SELECT 'dss_lineitem.l_orderkey->dss_orders', count(*),
  count(*) FILTER (WHERE l_orderkey IS NOT NULL AND l_orderkey NOT IN (SELECT o_orderkey FROM dss_orders WHERE o_orderkey IS NOT NULL)) FROM dss_lineitem
UNION ALL SELECT 'dss_lineitem.l_partkey->dss_part', count(*),
  count(*) FILTER (WHERE l_partkey IS NOT NULL AND l_partkey NOT IN (SELECT p_partkey FROM dss_part WHERE p_partkey IS NOT NULL)) FROM dss_lineitem
UNION ALL SELECT 'dss_lineitem.l_suppkey->dss_supplier', count(*),
  count(*) FILTER (WHERE l_suppkey IS NOT NULL AND l_suppkey NOT IN (SELECT s_suppkey FROM dss_supplier WHERE s_suppkey IS NOT NULL)) FROM dss_lineitem
UNION ALL SELECT 'dss_lineitem.l_partkey,l_suppkey->dss_partsupp', count(*),
  count(*) FILTER (WHERE l_partkey IS NOT NULL AND l_suppkey IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM dss_partsupp WHERE ps_partkey = l_partkey AND ps_suppkey = l_suppkey)) FROM dss_lineitem
