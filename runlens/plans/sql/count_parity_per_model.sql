-- Query counts of the two runs side by side per table and model.
WITH c AS (
  SELECT 'sql_headers' AS table_name, run_id, model, query_name FROM sql_headers
  UNION ALL SELECT 'sql_details', run_id, model, query_name FROM sql_details
  UNION ALL SELECT 'xmla_headers', run_id, model, query_name FROM xmla_headers
  UNION ALL SELECT 'xmla_responses', run_id, model, query_name FROM xmla_responses
)
SELECT table_name, model,
       count(CASE WHEN run_id = '2024-06-03-Vt4QmZ81Lc' THEN query_name END) AS count_a,
       count(CASE WHEN run_id = '2024-06-10-Jw9XbE27Ns' THEN query_name END) AS count_b,
       count(CASE WHEN run_id = '2024-06-03-Vt4QmZ81Lc' THEN query_name END)
         = count(CASE WHEN run_id = '2024-06-10-Jw9XbE27Ns' THEN query_name END) AS passed
FROM c WHERE run_id IN ('2024-06-03-Vt4QmZ81Lc', '2024-06-10-Jw9XbE27Ns')
GROUP BY table_name, model
