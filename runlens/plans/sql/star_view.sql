-- Line-item facts with their order's customer geography and segment, part attributes and price tier.
SELECT l.l_orderkey, l.l_linenumber, year(l.l_shipdate) AS year, quarter(l.l_shipdate) AS quarter,
       month(l.l_shipdate) AS month, r.r_name AS region, n.n_name AS nation, c.c_mktsegment AS segment,
       p.p_type, p.p_brand, p.p_partkey, CAST(floor(l.l_extendedprice / 20000) AS BIGINT) AS tier,
       CASE WHEN l.l_extendedprice IS NOT NULL THEN
         lpad(CAST(CAST(floor(l.l_extendedprice / 20000) * 20000 AS BIGINT) AS VARCHAR), 6, ' ') || '-' ||
         CAST(CAST((floor(l.l_extendedprice / 20000) + 1) * 20000 AS BIGINT) AS VARCHAR) END AS tier_label,
       l.l_quantity, l.l_extendedprice, l.l_discount, l.l_tax
FROM lineitem l
LEFT JOIN orders o ON o.o_orderkey = l.l_orderkey
LEFT JOIN customer c ON c.c_custkey = o.o_custkey
LEFT JOIN nation n ON n.n_nationkey = c.c_nationkey
LEFT JOIN region r ON r.r_regionkey = n.n_regionkey
LEFT JOIN part p ON p.p_partkey = l.l_partkey
