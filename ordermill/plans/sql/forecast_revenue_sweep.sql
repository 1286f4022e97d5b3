-- Forecast revenue for every start year 1993-1997, discount 0.02-0.09 and quantity 24 or 25.
WITH grid AS (
  SELECT make_date(y, 1, 1) AS start_date, CAST(d / 100.0 AS DECIMAL(15,2)) AS discount,
         CAST(q AS DECIMAL(15,2)) AS quantity
  FROM range(1993, 1998) t1(y), range(2, 10) t2(d), (VALUES (24), (25)) t3(q)
)
SELECT g.start_date, g.discount, g.quantity,
       CAST(sum(l.l_extendedprice * l.l_discount) AS DECIMAL(38,4)) AS revenue
FROM grid g LEFT JOIN dss_lineitem l
  ON l.l_shipdate >= g.start_date AND l.l_shipdate < g.start_date + INTERVAL 1 YEAR
 AND l.l_discount BETWEEN g.discount - 0.01 AND g.discount + 0.01
 AND l.l_quantity < g.quantity
GROUP BY g.start_date, g.discount, g.quantity
