-- Logged query names per table, run and model; a table passes with exactly two equal groups.
WITH c AS (
  SELECT 'sql_headers' AS table_name, run_id, model, count(query_name) AS num_queries FROM sql_headers
   WHERE run_id IN ('2024-06-03-Vt4QmZ81Lc', '2024-06-10-Jw9XbE27Ns') GROUP BY run_id, model
  UNION ALL
  SELECT 'sql_details', run_id, model, count(query_name) FROM sql_details
   WHERE run_id IN ('2024-06-03-Vt4QmZ81Lc', '2024-06-10-Jw9XbE27Ns') GROUP BY run_id, model
  UNION ALL
  SELECT 'xmla_headers', run_id, model, count(query_name) FROM xmla_headers
   WHERE run_id IN ('2024-06-03-Vt4QmZ81Lc', '2024-06-10-Jw9XbE27Ns') GROUP BY run_id, model
  UNION ALL
  SELECT 'xmla_responses', run_id, model, count(query_name) FROM xmla_responses
   WHERE run_id IN ('2024-06-03-Vt4QmZ81Lc', '2024-06-10-Jw9XbE27Ns') GROUP BY run_id, model
)
SELECT table_name, run_id, model, num_queries,
       count(*) OVER (PARTITION BY table_name) = 2
       AND min(num_queries) OVER (PARTITION BY table_name) = max(num_queries) OVER (PARTITION BY table_name)
       AS table_passed
FROM c
