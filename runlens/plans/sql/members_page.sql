-- The first 50,000 part members by key with their total quantity.
WITH p AS (SELECT p_partkey, p_name FROM part ORDER BY p_partkey LIMIT 50000 OFFSET 0),
q AS (SELECT l_partkey, CAST(sum(round(CAST(l_quantity AS DECIMAL(38,6)), 2)) AS DECIMAL(38,2)) AS quantity
      FROM lineitem GROUP BY l_partkey)
SELECT row_number() OVER (ORDER BY p.p_partkey) - 1 AS position, p.p_partkey, p.p_name, q.quantity
FROM p LEFT JOIN q ON q.l_partkey = p.p_partkey
