-- Runs held in the archive per protocol with distinct executions, failures, models, tests and span.
WITH h AS (
  SELECT DISTINCT ON (run_id, execution_id) 'sql' AS protocol, * FROM sql_headers
  UNION ALL
  SELECT DISTINCT ON (run_id, execution_id) 'xmla', * FROM xmla_headers)
SELECT protocol, run_id, count(*) AS executions, count(*) FILTER (WHERE status = 'FAILED') AS failures,
       list_sort(list_distinct(list(model))) AS models,
       list_sort(list_distinct(list(test_name))) AS test_names,
       min(header_ts) AS first_ts, max(header_ts) AS last_ts
FROM h GROUP BY protocol, run_id
