-- Measures of 2001 facts in the workload's (segment, tier) and (region, priority digit) groups.
WITH s AS (
  SELECT l.*, c.c_mktsegment AS segment, r.r_name AS region, floor(l.l_extendedprice / 20000) AS tier,
         substr(o.o_orderpriority, 1, 1) AS d
  FROM lineitem l
  LEFT JOIN orders o ON o.o_orderkey = l.l_orderkey
  LEFT JOIN customer c ON c.c_custkey = o.o_custkey
  LEFT JOIN nation n ON n.n_nationkey = c.c_nationkey
  LEFT JOIN region r ON r.r_regionkey = n.n_regionkey)
SELECT count(*) AS facts,
       CAST(sum(round(CAST(l_quantity AS DECIMAL(38,6)), 2)) AS DECIMAL(38,2)) AS quantity,
       CAST(sum(round(CAST(l_extendedprice AS DECIMAL(38,6)), 2)) AS DECIMAL(38,2)) AS revenue,
       avg(l_extendedprice) AS avg_price,
       CASE WHEN sum(l_quantity) <> 0 THEN sum(l_extendedprice * (1 - l_discount)) / sum(l_quantity) END AS net_per_unit
FROM s
WHERE year(l_shipdate) = 2001
  AND ((segment = 'BUILDING' AND tier = 2) OR (segment = 'MACHINERY' AND tier = 1) OR (segment = 'HOUSEHOLD' AND tier = 3))
  AND ((region = 'ASIA' AND d IN ('1', '2')) OR (region = 'EUROPE' AND d IN ('2', '3'))
       OR (region = 'AMERICA' AND d IN ('3', '5')))
