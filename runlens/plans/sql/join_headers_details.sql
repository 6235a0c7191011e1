-- Each execution header with each of its result rows; executions without rows kept.
SELECT h.run_id || ':' || CAST(h.execution_id AS VARCHAR) AS run_key, h.run_id, h.model, h.query_name,
       h.source_query_id, h.query_hash, h.status, h.session_id, h.execution_id, h.test_name,
       h.concurrent_users, h.header_ts, h.duration_ms AS header_duration_ms, d.rownumber, d.row_hash
FROM sql_headers h LEFT JOIN sql_details d ON d.run_id = h.run_id AND d.execution_id = h.execution_id
