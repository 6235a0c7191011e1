-- Distinct executions per run in the bands failed, low (< 1000 ms), middle, high (>= 6000 ms), unknown.
WITH e AS (SELECT DISTINCT ON (run_id, execution_id) * FROM sql_headers)
SELECT run_id,
       CASE WHEN status = 'FAILED' THEN 'failed'
            WHEN status = 'SUCCEEDED' AND duration_ms < 1000 THEN 'low'
            WHEN status = 'SUCCEEDED' AND duration_ms < 6000 THEN 'middle'
            WHEN status = 'SUCCEEDED' AND duration_ms >= 6000 THEN 'high'
            ELSE 'unknown' END AS band,
       count(*) AS executions
FROM e GROUP BY ALL
