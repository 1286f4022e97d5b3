-- every order line with what its keys lead to, looked up one by one; keys are unique in the tables they lead to
SELECT l_orderkey, l_linenumber, l_partkey, l_suppkey, l_shipdate, l_quantity, o_custkey, o_orderdate, c_mktsegment,
       home.n_name AS cust_nation, (SELECT r_name FROM dss_region WHERE r_regionkey = home.n_regionkey) AS cust_region,
       base.n_name AS supp_nation, (SELECT r_name FROM dss_region WHERE r_regionkey = base.n_regionkey) AS supp_region,
       p_brand, p_type,
       CAST(l_extendedprice * (1 - l_discount) AS DECIMAL(38, 4)) AS revenue,
       CAST(l_extendedprice * (1 - l_discount) - ps_supplycost * l_quantity AS DECIMAL(38, 4)) AS profit
FROM dss_lineitem
LEFT JOIN dss_orders ON o_orderkey = l_orderkey
LEFT JOIN dss_customer ON c_custkey = o_custkey
LEFT JOIN dss_nation home ON home.n_nationkey = c_nationkey
LEFT JOIN dss_supplier ON s_suppkey = l_suppkey
LEFT JOIN dss_nation base ON base.n_nationkey = s_nationkey
LEFT JOIN dss_part ON p_partkey = l_partkey
LEFT JOIN (SELECT ps_partkey, ps_suppkey, max(ps_supplycost) AS ps_supplycost FROM dss_partsupp GROUP BY ALL)
       ON ps_partkey = l_partkey AND ps_suppkey = l_suppkey
