-- Per model, latency changes of at least 70% each way between the latest executions, and the largest of each.
WITH j AS (
  SELECT h.*, d.rownumber FROM sql_headers h
  LEFT JOIN sql_details d ON d.run_id = h.run_id AND d.execution_id = h.execution_id),
r AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, test_name, model, query_hash, concurrent_users
                               ORDER BY header_ts DESC, session_id DESC, execution_id DESC) AS rn FROM j),
a AS (SELECT * FROM r WHERE rn = 1 AND run_id = '2024-06-03-Vt4QmZ81Lc'),
b AS (SELECT * FROM r WHERE rn = 1 AND run_id = '2024-06-10-Jw9XbE27Ns'),
p AS (
  SELECT a.model AS model_name, a.query_name, a.source_query_id AS query_id, a.query_hash, a.status,
         a.concurrent_users, a.duration_ms AS duration_a, b.duration_ms AS duration_b,
         CASE WHEN a.duration_ms <> 0 AND b.duration_ms IS NOT NULL THEN
           CAST(sign(b.duration_ms - a.duration_ms) * ((20000 * abs(b.duration_ms - a.duration_ms) + a.duration_ms)
                // (2 * a.duration_ms)) AS DOUBLE) / 100
         END AS pct_diff
  FROM a JOIN b ON a.model = b.model AND a.query_hash = b.query_hash),
diff AS (
  SELECT *, CASE WHEN pct_diff > 0 THEN 'SLOWER' WHEN pct_diff < 0 THEN 'FASTER' ELSE 'SAME' END AS perf_change
  FROM p WHERE abs(pct_diff) >= 70)
SELECT model_name, count(*) FILTER (WHERE perf_change = 'SLOWER') AS slower,
       count(*) FILTER (WHERE perf_change = 'FASTER') AS faster,
       max(CASE WHEN pct_diff > 0 THEN pct_diff END) AS max_slowdown_pct,
       min(CASE WHEN pct_diff < 0 THEN pct_diff END) AS max_speedup_pct
FROM diff GROUP BY model_name
