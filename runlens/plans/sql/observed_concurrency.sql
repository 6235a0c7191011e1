-- Executions in flight per run at each instant the number changes, with the running peak.
WITH e AS (SELECT DISTINCT ON (run_id, execution_id) * FROM sql_headers),
ev AS (
  SELECT run_id, epoch_us(header_ts) AS t, 1 AS d FROM e WHERE duration_ms > 0
  UNION ALL
  SELECT run_id, epoch_us(header_ts) + duration_ms * 1000, -1 FROM e WHERE duration_ms > 0),
n AS (SELECT run_id, t, sum(d) AS net FROM ev GROUP BY run_id, t HAVING sum(d) <> 0),
r AS (SELECT run_id, t, sum(net) OVER (PARTITION BY run_id ORDER BY t) AS in_flight FROM n)
SELECT run_id, make_timestamp(t) AS at_ts, in_flight,
       max(in_flight) OVER (PARTITION BY run_id ORDER BY t) AS peak_so_far
FROM r
