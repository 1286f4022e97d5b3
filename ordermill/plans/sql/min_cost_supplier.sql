-- Suppliers of EUROPE offering size-15 '%BRASS' parts at the region's lowest supply cost.
WITH cand AS (
  SELECT p_partkey, p_mfgr FROM dss_part WHERE p_size = 15 AND p_type LIKE '%BRASS'
), regional AS (
  SELECT ps.ps_partkey, ps.ps_suppkey, ps.ps_supplycost, s.*, n.n_name
  FROM dss_partsupp ps
  JOIN dss_supplier s ON s.s_suppkey = ps.ps_suppkey
  JOIN dss_nation n ON n.n_nationkey = s.s_nationkey
  JOIN dss_region r ON r.r_regionkey = n.n_regionkey
  WHERE r.r_name = 'EUROPE' AND ps.ps_partkey IN (SELECT p_partkey FROM cand)
), lowest AS (
  SELECT ps_partkey, min(ps_supplycost) AS min_cost FROM regional GROUP BY ps_partkey
)
SELECT r.s_acctbal, r.s_name, r.n_name, c.p_partkey, c.p_mfgr, r.s_address, r.s_phone, r.s_comment
FROM regional r
JOIN lowest l ON l.ps_partkey = r.ps_partkey AND l.min_cost = r.ps_supplycost
JOIN cand c ON c.p_partkey = r.ps_partkey
ORDER BY r.s_acctbal DESC, r.n_name, r.s_name, c.p_partkey, r.s_suppkey
LIMIT 100
