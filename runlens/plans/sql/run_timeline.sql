-- Executions, failures and mean latency per run in at most 1000 equal time buckets.
WITH e AS (SELECT DISTINCT ON (run_id, execution_id) *, epoch_us(header_ts) AS us FROM sql_headers),
s AS (SELECT run_id, min(us) AS t0, (max(us) - min(us) + 1 + 999) // 1000 AS w FROM e GROUP BY run_id)
SELECT e.run_id, (us - t0) // w AS bucket, make_timestamp(t0 + ((us - t0) // w) * w) AS bucket_start,
       count(*) AS executions, count(*) FILTER (WHERE status = 'FAILED') AS failures,
       avg(CASE WHEN status = 'SUCCEEDED' THEN duration_ms END) AS mean_ms
FROM e JOIN s USING (run_id) GROUP BY ALL
