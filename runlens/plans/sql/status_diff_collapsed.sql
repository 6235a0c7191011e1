-- Status differences of the two SQL runs folded into distinct pairs with their number.
WITH a AS (SELECT * FROM sql_details WHERE run_id = '2024-06-03-Vt4QmZ81Lc'),
     b AS (SELECT * FROM sql_details WHERE run_id = '2024-06-10-Jw9XbE27Ns'),
     pairs AS (
SELECT coalesce(a.query_hash, b.query_hash) AS query_hash,
       a.query_name AS query_name_a, a.status AS status_a,
       b.query_name AS query_name_b, b.status AS status_b,
       CASE WHEN a.run_id IS NULL THEN 'Failed in B only (Query missing from A)'
            WHEN b.run_id IS NULL THEN 'Failed in A only (Query missing from B)'
            WHEN a.status = 'FAILED' AND b.status IS NOT NULL AND b.status <> 'FAILED' THEN 'Failed in A only'
            WHEN b.status = 'FAILED' AND a.status IS NOT NULL AND a.status <> 'FAILED' THEN 'Failed in B only'
            ELSE 'Status Mismatch' END AS failure_type
FROM a FULL OUTER JOIN b ON a.query_hash = b.query_hash
WHERE a.run_id IS NULL OR b.run_id IS NULL OR a.status IS DISTINCT FROM b.status)
SELECT query_hash, query_name_a, status_a, query_name_b, status_b, failure_type, count(*) AS pair_count
FROM pairs GROUP BY ALL
