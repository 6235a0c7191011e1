-- The All member and every ship year with the cube's measures.
SELECT grouping(year(l_shipdate)) = 1 AS is_all, year(l_shipdate) AS year, count(*) AS facts,
       CAST(sum(round(CAST(l_quantity AS DECIMAL(38,6)), 2)) AS DECIMAL(38,2)) AS quantity,
       CAST(sum(round(CAST(l_extendedprice AS DECIMAL(38,6)), 2)) AS DECIMAL(38,2)) AS revenue,
       avg(l_extendedprice) AS avg_price,
       CASE WHEN sum(l_quantity) <> 0 THEN sum(l_extendedprice * (1 - l_discount)) / sum(l_quantity) END AS net_per_unit
FROM lineitem GROUP BY ROLLUP (year(l_shipdate))
