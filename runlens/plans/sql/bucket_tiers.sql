-- Facts and revenue per price tier with its padded label.
SELECT CAST(floor(l_extendedprice / 20000) AS BIGINT) AS tier,
       lpad(CAST(CAST(floor(l_extendedprice / 20000) * 20000 AS BIGINT) AS VARCHAR), 6, ' ') || '-' ||
       CAST(CAST((floor(l_extendedprice / 20000) + 1) * 20000 AS BIGINT) AS VARCHAR) AS tier_label,
       count(*) AS facts, CAST(sum(round(CAST(l_extendedprice AS DECIMAL(38,6)), 2)) AS DECIMAL(38,2)) AS revenue
FROM lineitem GROUP BY 1, 2
