-- Every part plus All, measures sliced to ship year 2001 and price tier 1.
WITH s AS (SELECT * FROM lineitem WHERE year(l_shipdate) = 2001 AND floor(l_extendedprice / 20000) = 1),
m AS (
  SELECT false AS is_all, p.p_partkey, p.p_name, count(s.l_partkey) AS facts,
         CAST(sum(round(CAST(s.l_quantity AS DECIMAL(38,6)), 2)) AS DECIMAL(38,2)) AS quantity,
         CAST(sum(round(CAST(s.l_extendedprice AS DECIMAL(38,6)), 2)) AS DECIMAL(38,2)) AS revenue
  FROM part p LEFT JOIN s ON s.l_partkey = p.p_partkey GROUP BY p.p_partkey, p.p_name)
SELECT * FROM m
UNION ALL
SELECT true, NULL, NULL, count(*),
       CAST(sum(round(CAST(l_quantity AS DECIMAL(38,6)), 2)) AS DECIMAL(38,2)),
       CAST(sum(round(CAST(l_extendedprice AS DECIMAL(38,6)), 2)) AS DECIMAL(38,2))
FROM s
