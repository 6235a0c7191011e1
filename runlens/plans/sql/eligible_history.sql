-- History queries passing the harvest filters for SQL on cube Store Sales, with plan and result.
SELECT q.query_id, q.service, q.query_language, q.query_text, p.cube_name, p.project_id,
       p.planning_started, r.succeeded, r.finished, r.result_size
FROM queries q
JOIN queries_planned p ON p.query_id = q.query_id
JOIN query_results r ON r.query_id = q.query_id
WHERE q.service = 'user-query' AND r.succeeded AND q.query_language = 'sql' AND p.cube_name = 'Store Sales'
  AND p.planning_started > TIMESTAMPTZ '2024-04-02 00:00:00+00'
  AND length(q.query_text) > 1
  AND NOT starts_with(q.query_text, '/* Virtual query to get the members of a level */')
  AND NOT starts_with(q.query_text, '-- statement does not return rows')
