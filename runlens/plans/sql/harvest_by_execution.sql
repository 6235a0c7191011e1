-- Distinct successful user queries of the 60 days before 2024-06-01 UTC, each execution weighed once.
WITH eligible AS (
  SELECT q.query_id, q.service, q.query_language, q.query_text, p.cube_name, p.project_id,
         p.planning_started, r.finished, r.result_size
  FROM queries q
  JOIN queries_planned p ON p.query_id = q.query_id
  JOIN query_results r ON r.query_id = q.query_id
  WHERE q.service = 'user-query' AND r.succeeded
    AND p.planning_started > TIMESTAMPTZ '2024-04-02 00:00:00+00'
    AND length(q.query_text) > 1
    AND NOT starts_with(q.query_text, '/* Virtual query to get the members of a level */')
    AND NOT starts_with(q.query_text, '-- statement does not return rows')
), subs AS (
  SELECT query_id, max(subquery_text) AS max_sub FROM subqueries GROUP BY query_id
)
SELECT service, query_language, query_text AS inbound_text,
       max(CAST(e.query_id AS VARCHAR)) AS source_query_id,
       max(max_sub) AS outbound_text, cube_name, project_id,
       coalesce(max(max_sub) LIKE '%as_agg_%', false) AS used_agg,
       count(*) AS num_times,
       avg(CASE WHEN finished IS NOT NULL THEN epoch_us(finished) - epoch_us(planning_started) END) / 1e6
         AS elapsed_time_in_seconds,
       avg(result_size) AS avg_result_size
FROM eligible e LEFT JOIN subs s ON s.query_id = e.query_id
GROUP BY service, query_language, query_text, cube_name, project_id
