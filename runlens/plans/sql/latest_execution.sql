-- Newest execution per test, model, query hash and load level of the baseline run, over the joined view.
WITH j AS (
  SELECT h.*, d.rownumber FROM sql_headers h
  LEFT JOIN sql_details d ON d.run_id = h.run_id AND d.execution_id = h.execution_id
  WHERE h.run_id = '2024-06-03-Vt4QmZ81Lc'),
r AS (
  SELECT *, row_number() OVER (PARTITION BY test_name, model, query_hash, concurrent_users
                               ORDER BY header_ts DESC, session_id DESC, execution_id DESC) AS rn FROM j)
SELECT test_name, model AS model_name, query_hash, concurrent_users, query_name, source_query_id AS query_id,
       status, execution_id, header_ts, duration_ms
FROM r WHERE rn = 1
