-- Nearest-rank response-time statistics per (run, query hash) and per run, over distinct executions.
WITH e AS (
  SELECT DISTINCT ON (run_id, execution_id) * FROM sql_headers),
p AS (
  SELECT run_id, query_hash, status,
         CASE WHEN status = 'SUCCEEDED' AND duration_ms IS NOT NULL THEN duration_ms END AS d FROM e),
g AS (
  SELECT run_id, 'query' AS level, query_hash, d, status FROM p
  UNION ALL SELECT run_id, 'run', NULL, d, status FROM p),
r AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, level, query_hash ORDER BY d) AS rk,
         count(d) OVER (PARTITION BY run_id, level, query_hash) AS n FROM g)
SELECT run_id, level, query_hash, count(*) AS executions, count(*) FILTER (WHERE status = 'FAILED') AS failures,
       min(d) AS min_ms, avg(d) AS mean_ms, max(d) AS max_ms,
       max(CASE WHEN d IS NOT NULL AND rk = ceil(0.50 * n) THEN d END) AS p50_ms,
       max(CASE WHEN d IS NOT NULL AND rk = ceil(0.75 * n) THEN d END) AS p75_ms,
       max(CASE WHEN d IS NOT NULL AND rk = ceil(0.95 * n) THEN d END) AS p95_ms,
       max(CASE WHEN d IS NOT NULL AND rk = ceil(0.99 * n) THEN d END) AS p99_ms
FROM r GROUP BY run_id, level, query_hash
