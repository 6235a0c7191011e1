-- Every XMLA execution pair of the same model, hash and simulated user whose change reaches 70%.
WITH a AS (SELECT * FROM xmla_headers WHERE run_id = '2024-06-03-Vt4QmZ81Lc'),
     b AS (SELECT * FROM xmla_headers WHERE run_id = '2024-06-10-Jw9XbE27Ns'),
p AS (
  SELECT a.model AS model_name, a.query_name, a.source_query_id AS query_id, a.query_hash, a.status,
         a.session_id AS simulation_user, a.duration_ms AS duration_a, b.duration_ms AS duration_b,
         CASE WHEN a.duration_ms <> 0 AND b.duration_ms IS NOT NULL THEN
           CAST(sign(b.duration_ms - a.duration_ms) * ((20000 * abs(b.duration_ms - a.duration_ms) + a.duration_ms) // (2 * a.duration_ms)) AS DOUBLE) / 100
         END AS pct_diff
  FROM a JOIN b ON a.model = b.model AND a.query_hash = b.query_hash AND a.session_id = b.session_id)
SELECT *, CASE WHEN pct_diff > 0 THEN 'SLOWER' WHEN pct_diff < 0 THEN 'FASTER' ELSE 'SAME' END AS perf_change
FROM p WHERE abs(pct_diff) >= 70
