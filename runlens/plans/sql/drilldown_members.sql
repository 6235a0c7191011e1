-- All, every ship year, and the quarters of 1998, 2001 and 2003, with quantity and revenue.
WITH g AS (
  SELECT grouping(year(l_shipdate), quarter(l_shipdate)) AS gid, year(l_shipdate) AS year,
         quarter(l_shipdate) AS quarter,
         CAST(sum(round(CAST(l_quantity AS DECIMAL(38,6)), 2)) AS DECIMAL(38,2)) AS quantity,
         CAST(sum(round(CAST(l_extendedprice AS DECIMAL(38,6)), 2)) AS DECIMAL(38,2)) AS revenue
  FROM lineitem
  GROUP BY GROUPING SETS ((), (year(l_shipdate)), (year(l_shipdate), quarter(l_shipdate))))
SELECT CASE gid WHEN 3 THEN 'All' WHEN 1 THEN 'Year' ELSE 'Quarter' END AS level, year, quarter, quantity, revenue
FROM g WHERE gid <> 0 OR year IN (1998, 2001, 2003)
