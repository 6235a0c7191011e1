-- Segment drill-down (All and every segment) with the calculated members Industrial and Consumer.
WITH s AS (
  SELECT l.*, c.c_mktsegment AS segment
  FROM lineitem l
  LEFT JOIN orders o ON o.o_orderkey = l.l_orderkey
  LEFT JOIN customer c ON c.c_custkey = o.o_custkey),
g(member_name, member) AS (
  VALUES ('Industrial', 'AUTOMOBILE'), ('Industrial', 'BUILDING'), ('Industrial', 'MACHINERY'),
         ('Consumer', 'FURNITURE'), ('Consumer', 'HOUSEHOLD'))
SELECT 'All' AS member_type, NULL AS member, count(*) AS facts,
       CAST(sum(round(CAST(l_quantity AS DECIMAL(38,6)), 2)) AS DECIMAL(38,2)) AS quantity,
       CAST(sum(round(CAST(l_extendedprice AS DECIMAL(38,6)), 2)) AS DECIMAL(38,2)) AS revenue,
       avg(l_extendedprice) AS avg_price,
       CASE WHEN sum(l_quantity) <> 0 THEN sum(l_extendedprice * (1 - l_discount)) / sum(l_quantity) END AS net_per_unit FROM s
UNION ALL
SELECT 'Member', segment, count(*) AS facts,
       CAST(sum(round(CAST(l_quantity AS DECIMAL(38,6)), 2)) AS DECIMAL(38,2)) AS quantity,
       CAST(sum(round(CAST(l_extendedprice AS DECIMAL(38,6)), 2)) AS DECIMAL(38,2)) AS revenue,
       avg(l_extendedprice) AS avg_price,
       CASE WHEN sum(l_quantity) <> 0 THEN sum(l_extendedprice * (1 - l_discount)) / sum(l_quantity) END AS net_per_unit FROM s GROUP BY segment
UNION ALL
SELECT 'Calculated', g.member_name, count(*) AS facts,
       CAST(sum(round(CAST(l_quantity AS DECIMAL(38,6)), 2)) AS DECIMAL(38,2)) AS quantity,
       CAST(sum(round(CAST(l_extendedprice AS DECIMAL(38,6)), 2)) AS DECIMAL(38,2)) AS revenue,
       avg(l_extendedprice) AS avg_price,
       CASE WHEN sum(l_quantity) <> 0 THEN sum(l_extendedprice * (1 - l_discount)) / sum(l_quantity) END AS net_per_unit FROM s JOIN g ON s.segment = g.member GROUP BY g.member_name
