-- Rows written per table by a first CSV export.
SELECT 'dss_region' AS table_name, 'written' AS status, CAST(count(*) AS BIGINT) AS rows FROM dss_region
UNION ALL SELECT 'dss_nation', 'written', count(*) FROM dss_nation
UNION ALL SELECT 'dss_supplier', 'written', count(*) FROM dss_supplier
UNION ALL SELECT 'dss_part', 'written', count(*) FROM dss_part
UNION ALL SELECT 'dss_partsupp', 'written', count(*) FROM dss_partsupp
UNION ALL SELECT 'dss_customer', 'written', count(*) FROM dss_customer
UNION ALL SELECT 'dss_orders', 'written', count(*) FROM dss_orders
UNION ALL SELECT 'dss_lineitem', 'written', count(*) FROM dss_lineitem
