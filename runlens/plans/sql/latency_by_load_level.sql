-- Nearest-rank response-time statistics per run and load level, over distinct executions.
WITH e AS (
  SELECT DISTINCT ON (run_id, execution_id) * FROM sql_headers),
p AS (
  SELECT run_id, concurrent_users, status,
         CASE WHEN status = 'SUCCEEDED' AND duration_ms IS NOT NULL THEN duration_ms END AS d FROM e),
r AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, concurrent_users ORDER BY d) AS rk,
         count(d) OVER (PARTITION BY run_id, concurrent_users) AS n FROM p)
SELECT run_id, concurrent_users, count(*) AS executions, count(*) FILTER (WHERE status = 'FAILED') AS failures,
       avg(d) AS mean_ms,
       max(CASE WHEN d IS NOT NULL AND rk = ceil(0.50 * n) THEN d END) AS p50_ms,
       max(CASE WHEN d IS NOT NULL AND rk = ceil(0.95 * n) THEN d END) AS p95_ms,
       max(CASE WHEN d IS NOT NULL AND rk = ceil(0.99 * n) THEN d END) AS p99_ms
FROM r GROUP BY run_id, concurrent_users
