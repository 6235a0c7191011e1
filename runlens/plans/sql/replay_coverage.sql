-- Production queries with the executions of the baseline run that were harvested from them.
WITH eligible AS (
  SELECT q.query_id, q.query_language, q.query_text, p.cube_name, epoch_us(p.planning_started) AS s, epoch_us(r.finished) AS f
  FROM queries q
  JOIN queries_planned p ON p.query_id = q.query_id
  JOIN query_results r ON r.query_id = q.query_id
  WHERE q.service = 'user-query' AND r.succeeded
    AND p.planning_started > TIMESTAMPTZ '2024-04-02 00:00:00+00'
    AND length(q.query_text) > 1
    AND NOT starts_with(q.query_text, '/* Virtual query to get the members of a level */')
    AND NOT starts_with(q.query_text, '-- statement does not return rows')
), replayed AS (
  SELECT DISTINCT 'sql' AS protocol, execution_id, source_query_id, status, duration_ms FROM sql_headers WHERE run_id = '2024-06-03-Vt4QmZ81Lc'
  UNION ALL
  SELECT DISTINCT 'xmla', execution_id, source_query_id, status, duration_ms FROM xmla_headers WHERE run_id = '2024-06-03-Vt4QmZ81Lc'
), traced AS (
  SELECT query_language, cube_name, query_text, r.* FROM replayed r LEFT JOIN eligible e ON CAST(e.query_id AS VARCHAR) = r.source_query_id
), replay AS (
  SELECT query_language, cube_name, query_text, count(*) AS replays, count(*) FILTER (status = 'FAILED') AS failures,
         avg(duration_ms) FILTER (status = 'SUCCEEDED') / 1000 AS replay_seconds
  FROM traced GROUP BY ALL
), production AS (
  SELECT query_language, cube_name, query_text, count(*) AS production_runs, avg(f - s) / 1e6 AS production_seconds FROM eligible GROUP BY ALL
)
SELECT coalesce(p.query_language, r.query_language) AS query_language, coalesce(p.cube_name, r.cube_name) AS cube_name,
       coalesce(p.query_text, r.query_text) AS query_text, coalesce(production_runs, 0) AS production_runs, production_seconds,
       coalesce(replays, 0) AS replays, coalesce(failures, 0) AS failures, replay_seconds
FROM production p FULL JOIN replay r
  ON (p.query_language, p.cube_name, p.query_text) = (r.query_language, r.cube_name, r.query_text)
