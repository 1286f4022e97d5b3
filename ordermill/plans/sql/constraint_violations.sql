-- Per declared column: NOT NULL violations and VARCHAR(n) overruns in code points.
SELECT 'dss_region' AS table_name, 'r_regionkey' AS column_name, CAST(count(*) FILTER (WHERE r_regionkey IS NULL) AS BIGINT) AS null_violations, CAST(0 AS BIGINT) AS length_violations FROM dss_region
UNION ALL SELECT 'dss_region' AS table_name, 'r_name' AS column_name, CAST(count(*) FILTER (WHERE r_name IS NULL) AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(r_name) > 25) AS BIGINT) AS length_violations FROM dss_region
UNION ALL SELECT 'dss_region' AS table_name, 'r_comment' AS column_name, CAST(0 AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(r_comment) > 152) AS BIGINT) AS length_violations FROM dss_region
UNION ALL SELECT 'dss_nation' AS table_name, 'n_nationkey' AS column_name, CAST(count(*) FILTER (WHERE n_nationkey IS NULL) AS BIGINT) AS null_violations, CAST(0 AS BIGINT) AS length_violations FROM dss_nation
UNION ALL SELECT 'dss_nation' AS table_name, 'n_name' AS column_name, CAST(count(*) FILTER (WHERE n_name IS NULL) AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(n_name) > 25) AS BIGINT) AS length_violations FROM dss_nation
UNION ALL SELECT 'dss_nation' AS table_name, 'n_regionkey' AS column_name, CAST(count(*) FILTER (WHERE n_regionkey IS NULL) AS BIGINT) AS null_violations, CAST(0 AS BIGINT) AS length_violations FROM dss_nation
UNION ALL SELECT 'dss_nation' AS table_name, 'n_comment' AS column_name, CAST(0 AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(n_comment) > 152) AS BIGINT) AS length_violations FROM dss_nation
UNION ALL SELECT 'dss_supplier' AS table_name, 's_suppkey' AS column_name, CAST(count(*) FILTER (WHERE s_suppkey IS NULL) AS BIGINT) AS null_violations, CAST(0 AS BIGINT) AS length_violations FROM dss_supplier
UNION ALL SELECT 'dss_supplier' AS table_name, 's_name' AS column_name, CAST(count(*) FILTER (WHERE s_name IS NULL) AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(s_name) > 25) AS BIGINT) AS length_violations FROM dss_supplier
UNION ALL SELECT 'dss_supplier' AS table_name, 's_address' AS column_name, CAST(count(*) FILTER (WHERE s_address IS NULL) AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(s_address) > 40) AS BIGINT) AS length_violations FROM dss_supplier
UNION ALL SELECT 'dss_supplier' AS table_name, 's_nationkey' AS column_name, CAST(count(*) FILTER (WHERE s_nationkey IS NULL) AS BIGINT) AS null_violations, CAST(0 AS BIGINT) AS length_violations FROM dss_supplier
UNION ALL SELECT 'dss_supplier' AS table_name, 's_phone' AS column_name, CAST(count(*) FILTER (WHERE s_phone IS NULL) AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(s_phone) > 15) AS BIGINT) AS length_violations FROM dss_supplier
UNION ALL SELECT 'dss_supplier' AS table_name, 's_acctbal' AS column_name, CAST(count(*) FILTER (WHERE s_acctbal IS NULL) AS BIGINT) AS null_violations, CAST(0 AS BIGINT) AS length_violations FROM dss_supplier
UNION ALL SELECT 'dss_supplier' AS table_name, 's_comment' AS column_name, CAST(count(*) FILTER (WHERE s_comment IS NULL) AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(s_comment) > 101) AS BIGINT) AS length_violations FROM dss_supplier
UNION ALL SELECT 'dss_part' AS table_name, 'p_partkey' AS column_name, CAST(count(*) FILTER (WHERE p_partkey IS NULL) AS BIGINT) AS null_violations, CAST(0 AS BIGINT) AS length_violations FROM dss_part
UNION ALL SELECT 'dss_part' AS table_name, 'p_name' AS column_name, CAST(count(*) FILTER (WHERE p_name IS NULL) AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(p_name) > 55) AS BIGINT) AS length_violations FROM dss_part
UNION ALL SELECT 'dss_part' AS table_name, 'p_mfgr' AS column_name, CAST(count(*) FILTER (WHERE p_mfgr IS NULL) AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(p_mfgr) > 25) AS BIGINT) AS length_violations FROM dss_part
UNION ALL SELECT 'dss_part' AS table_name, 'p_brand' AS column_name, CAST(count(*) FILTER (WHERE p_brand IS NULL) AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(p_brand) > 10) AS BIGINT) AS length_violations FROM dss_part
UNION ALL SELECT 'dss_part' AS table_name, 'p_type' AS column_name, CAST(count(*) FILTER (WHERE p_type IS NULL) AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(p_type) > 25) AS BIGINT) AS length_violations FROM dss_part
UNION ALL SELECT 'dss_part' AS table_name, 'p_size' AS column_name, CAST(count(*) FILTER (WHERE p_size IS NULL) AS BIGINT) AS null_violations, CAST(0 AS BIGINT) AS length_violations FROM dss_part
UNION ALL SELECT 'dss_part' AS table_name, 'p_container' AS column_name, CAST(count(*) FILTER (WHERE p_container IS NULL) AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(p_container) > 10) AS BIGINT) AS length_violations FROM dss_part
UNION ALL SELECT 'dss_part' AS table_name, 'p_retailprice' AS column_name, CAST(count(*) FILTER (WHERE p_retailprice IS NULL) AS BIGINT) AS null_violations, CAST(0 AS BIGINT) AS length_violations FROM dss_part
UNION ALL SELECT 'dss_part' AS table_name, 'p_comment' AS column_name, CAST(count(*) FILTER (WHERE p_comment IS NULL) AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(p_comment) > 23) AS BIGINT) AS length_violations FROM dss_part
UNION ALL SELECT 'dss_partsupp' AS table_name, 'ps_partkey' AS column_name, CAST(count(*) FILTER (WHERE ps_partkey IS NULL) AS BIGINT) AS null_violations, CAST(0 AS BIGINT) AS length_violations FROM dss_partsupp
UNION ALL SELECT 'dss_partsupp' AS table_name, 'ps_suppkey' AS column_name, CAST(count(*) FILTER (WHERE ps_suppkey IS NULL) AS BIGINT) AS null_violations, CAST(0 AS BIGINT) AS length_violations FROM dss_partsupp
UNION ALL SELECT 'dss_partsupp' AS table_name, 'ps_availqty' AS column_name, CAST(count(*) FILTER (WHERE ps_availqty IS NULL) AS BIGINT) AS null_violations, CAST(0 AS BIGINT) AS length_violations FROM dss_partsupp
UNION ALL SELECT 'dss_partsupp' AS table_name, 'ps_supplycost' AS column_name, CAST(count(*) FILTER (WHERE ps_supplycost IS NULL) AS BIGINT) AS null_violations, CAST(0 AS BIGINT) AS length_violations FROM dss_partsupp
UNION ALL SELECT 'dss_partsupp' AS table_name, 'ps_comment' AS column_name, CAST(count(*) FILTER (WHERE ps_comment IS NULL) AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(ps_comment) > 199) AS BIGINT) AS length_violations FROM dss_partsupp
UNION ALL SELECT 'dss_customer' AS table_name, 'c_custkey' AS column_name, CAST(count(*) FILTER (WHERE c_custkey IS NULL) AS BIGINT) AS null_violations, CAST(0 AS BIGINT) AS length_violations FROM dss_customer
UNION ALL SELECT 'dss_customer' AS table_name, 'c_name' AS column_name, CAST(count(*) FILTER (WHERE c_name IS NULL) AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(c_name) > 25) AS BIGINT) AS length_violations FROM dss_customer
UNION ALL SELECT 'dss_customer' AS table_name, 'c_address' AS column_name, CAST(count(*) FILTER (WHERE c_address IS NULL) AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(c_address) > 40) AS BIGINT) AS length_violations FROM dss_customer
UNION ALL SELECT 'dss_customer' AS table_name, 'c_nationkey' AS column_name, CAST(count(*) FILTER (WHERE c_nationkey IS NULL) AS BIGINT) AS null_violations, CAST(0 AS BIGINT) AS length_violations FROM dss_customer
UNION ALL SELECT 'dss_customer' AS table_name, 'c_phone' AS column_name, CAST(count(*) FILTER (WHERE c_phone IS NULL) AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(c_phone) > 15) AS BIGINT) AS length_violations FROM dss_customer
UNION ALL SELECT 'dss_customer' AS table_name, 'c_acctbal' AS column_name, CAST(count(*) FILTER (WHERE c_acctbal IS NULL) AS BIGINT) AS null_violations, CAST(0 AS BIGINT) AS length_violations FROM dss_customer
UNION ALL SELECT 'dss_customer' AS table_name, 'c_mktsegment' AS column_name, CAST(count(*) FILTER (WHERE c_mktsegment IS NULL) AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(c_mktsegment) > 10) AS BIGINT) AS length_violations FROM dss_customer
UNION ALL SELECT 'dss_customer' AS table_name, 'c_comment' AS column_name, CAST(count(*) FILTER (WHERE c_comment IS NULL) AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(c_comment) > 117) AS BIGINT) AS length_violations FROM dss_customer
UNION ALL SELECT 'dss_orders' AS table_name, 'o_orderkey' AS column_name, CAST(count(*) FILTER (WHERE o_orderkey IS NULL) AS BIGINT) AS null_violations, CAST(0 AS BIGINT) AS length_violations FROM dss_orders
UNION ALL SELECT 'dss_orders' AS table_name, 'o_custkey' AS column_name, CAST(count(*) FILTER (WHERE o_custkey IS NULL) AS BIGINT) AS null_violations, CAST(0 AS BIGINT) AS length_violations FROM dss_orders
UNION ALL SELECT 'dss_orders' AS table_name, 'o_orderstatus' AS column_name, CAST(count(*) FILTER (WHERE o_orderstatus IS NULL) AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(o_orderstatus) > 1) AS BIGINT) AS length_violations FROM dss_orders
UNION ALL SELECT 'dss_orders' AS table_name, 'o_totalprice' AS column_name, CAST(count(*) FILTER (WHERE o_totalprice IS NULL) AS BIGINT) AS null_violations, CAST(0 AS BIGINT) AS length_violations FROM dss_orders
UNION ALL SELECT 'dss_orders' AS table_name, 'o_orderdate' AS column_name, CAST(count(*) FILTER (WHERE o_orderdate IS NULL) AS BIGINT) AS null_violations, CAST(0 AS BIGINT) AS length_violations FROM dss_orders
UNION ALL SELECT 'dss_orders' AS table_name, 'o_orderpriority' AS column_name, CAST(count(*) FILTER (WHERE o_orderpriority IS NULL) AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(o_orderpriority) > 15) AS BIGINT) AS length_violations FROM dss_orders
UNION ALL SELECT 'dss_orders' AS table_name, 'o_clerk' AS column_name, CAST(count(*) FILTER (WHERE o_clerk IS NULL) AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(o_clerk) > 15) AS BIGINT) AS length_violations FROM dss_orders
UNION ALL SELECT 'dss_orders' AS table_name, 'o_shippriority' AS column_name, CAST(count(*) FILTER (WHERE o_shippriority IS NULL) AS BIGINT) AS null_violations, CAST(0 AS BIGINT) AS length_violations FROM dss_orders
UNION ALL SELECT 'dss_orders' AS table_name, 'o_comment' AS column_name, CAST(count(*) FILTER (WHERE o_comment IS NULL) AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(o_comment) > 79) AS BIGINT) AS length_violations FROM dss_orders
UNION ALL SELECT 'dss_lineitem' AS table_name, 'l_orderkey' AS column_name, CAST(count(*) FILTER (WHERE l_orderkey IS NULL) AS BIGINT) AS null_violations, CAST(0 AS BIGINT) AS length_violations FROM dss_lineitem
UNION ALL SELECT 'dss_lineitem' AS table_name, 'l_partkey' AS column_name, CAST(count(*) FILTER (WHERE l_partkey IS NULL) AS BIGINT) AS null_violations, CAST(0 AS BIGINT) AS length_violations FROM dss_lineitem
UNION ALL SELECT 'dss_lineitem' AS table_name, 'l_suppkey' AS column_name, CAST(count(*) FILTER (WHERE l_suppkey IS NULL) AS BIGINT) AS null_violations, CAST(0 AS BIGINT) AS length_violations FROM dss_lineitem
UNION ALL SELECT 'dss_lineitem' AS table_name, 'l_linenumber' AS column_name, CAST(count(*) FILTER (WHERE l_linenumber IS NULL) AS BIGINT) AS null_violations, CAST(0 AS BIGINT) AS length_violations FROM dss_lineitem
UNION ALL SELECT 'dss_lineitem' AS table_name, 'l_quantity' AS column_name, CAST(count(*) FILTER (WHERE l_quantity IS NULL) AS BIGINT) AS null_violations, CAST(0 AS BIGINT) AS length_violations FROM dss_lineitem
UNION ALL SELECT 'dss_lineitem' AS table_name, 'l_extendedprice' AS column_name, CAST(count(*) FILTER (WHERE l_extendedprice IS NULL) AS BIGINT) AS null_violations, CAST(0 AS BIGINT) AS length_violations FROM dss_lineitem
UNION ALL SELECT 'dss_lineitem' AS table_name, 'l_discount' AS column_name, CAST(count(*) FILTER (WHERE l_discount IS NULL) AS BIGINT) AS null_violations, CAST(0 AS BIGINT) AS length_violations FROM dss_lineitem
UNION ALL SELECT 'dss_lineitem' AS table_name, 'l_tax' AS column_name, CAST(count(*) FILTER (WHERE l_tax IS NULL) AS BIGINT) AS null_violations, CAST(0 AS BIGINT) AS length_violations FROM dss_lineitem
UNION ALL SELECT 'dss_lineitem' AS table_name, 'l_returnflag' AS column_name, CAST(count(*) FILTER (WHERE l_returnflag IS NULL) AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(l_returnflag) > 1) AS BIGINT) AS length_violations FROM dss_lineitem
UNION ALL SELECT 'dss_lineitem' AS table_name, 'l_linestatus' AS column_name, CAST(count(*) FILTER (WHERE l_linestatus IS NULL) AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(l_linestatus) > 1) AS BIGINT) AS length_violations FROM dss_lineitem
UNION ALL SELECT 'dss_lineitem' AS table_name, 'l_shipdate' AS column_name, CAST(count(*) FILTER (WHERE l_shipdate IS NULL) AS BIGINT) AS null_violations, CAST(0 AS BIGINT) AS length_violations FROM dss_lineitem
UNION ALL SELECT 'dss_lineitem' AS table_name, 'l_commitdate' AS column_name, CAST(count(*) FILTER (WHERE l_commitdate IS NULL) AS BIGINT) AS null_violations, CAST(0 AS BIGINT) AS length_violations FROM dss_lineitem
UNION ALL SELECT 'dss_lineitem' AS table_name, 'l_receiptdate' AS column_name, CAST(count(*) FILTER (WHERE l_receiptdate IS NULL) AS BIGINT) AS null_violations, CAST(0 AS BIGINT) AS length_violations FROM dss_lineitem
UNION ALL SELECT 'dss_lineitem' AS table_name, 'l_shipinstruct' AS column_name, CAST(count(*) FILTER (WHERE l_shipinstruct IS NULL) AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(l_shipinstruct) > 25) AS BIGINT) AS length_violations FROM dss_lineitem
UNION ALL SELECT 'dss_lineitem' AS table_name, 'l_shipmode' AS column_name, CAST(count(*) FILTER (WHERE l_shipmode IS NULL) AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(l_shipmode) > 10) AS BIGINT) AS length_violations FROM dss_lineitem
UNION ALL SELECT 'dss_lineitem' AS table_name, 'l_comment' AS column_name, CAST(count(*) FILTER (WHERE l_comment IS NULL) AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(l_comment) > 44) AS BIGINT) AS length_violations FROM dss_lineitem
