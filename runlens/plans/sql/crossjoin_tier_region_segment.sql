-- Tier label x region x segment, each All or a member, non-empty cells.
WITH s AS (
  SELECT l.*, c.c_mktsegment AS segment, r.r_name AS region,
         lpad(CAST(CAST(floor(l.l_extendedprice / 20000) * 20000 AS BIGINT) AS VARCHAR), 6, ' ') || '-' ||
         CAST(CAST((floor(l.l_extendedprice / 20000) + 1) * 20000 AS BIGINT) AS VARCHAR) AS tier_label
  FROM lineitem l
  LEFT JOIN orders o ON o.o_orderkey = l.l_orderkey
  LEFT JOIN customer c ON c.c_custkey = o.o_custkey
  LEFT JOIN nation n ON n.n_nationkey = c.c_nationkey
  LEFT JOIN region r ON r.r_regionkey = n.n_regionkey)
SELECT grouping(tier_label) = 1 AS tier_all, tier_label, grouping(region) = 1 AS region_all, region,
       grouping(segment) = 1 AS segment_all, segment, count(*) AS facts,
       CAST(sum(round(CAST(l_quantity AS DECIMAL(38,6)), 2)) AS DECIMAL(38,2)) AS quantity,
       CAST(sum(round(CAST(l_extendedprice AS DECIMAL(38,6)), 2)) AS DECIMAL(38,2)) AS revenue,
       avg(l_extendedprice) AS avg_price,
       CASE WHEN sum(l_quantity) <> 0 THEN sum(l_extendedprice * (1 - l_discount)) / sum(l_quantity) END AS net_per_unit
FROM s GROUP BY CUBE (tier_label, region, segment)
