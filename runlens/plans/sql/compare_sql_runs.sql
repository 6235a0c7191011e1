-- The SQL regression verdict of the baseline and candidate runs: one row per check and an overall row.
WITH j AS (
  SELECT h.*, d.rownumber FROM sql_headers h
  LEFT JOIN sql_details d ON d.run_id = h.run_id AND d.execution_id = h.execution_id),
r AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, test_name, model, query_hash, concurrent_users
                               ORDER BY header_ts DESC, session_id DESC, execution_id DESC) AS rn FROM j),
a AS (SELECT * FROM r WHERE rn = 1 AND run_id = '2024-06-03-Vt4QmZ81Lc'),
b AS (SELECT * FROM r WHERE rn = 1 AND run_id = '2024-06-10-Jw9XbE27Ns'),
p AS (
  SELECT a.model AS model_name, a.query_name, a.source_query_id AS query_id, a.query_hash, a.status,
         a.concurrent_users, a.duration_ms AS duration_a, b.duration_ms AS duration_b,
         CASE WHEN a.duration_ms <> 0 AND b.duration_ms IS NOT NULL THEN
           CAST(sign(b.duration_ms - a.duration_ms) * ((20000 * abs(b.duration_ms - a.duration_ms) + a.duration_ms) // (2 * a.duration_ms)) AS DOUBLE) / 100
         END AS pct_diff
  FROM a JOIN b ON a.model = b.model AND a.query_hash = b.query_hash),
lat AS (SELECT count(*) AS n FROM p WHERE abs(pct_diff) >= 70),
da AS (SELECT * FROM sql_details WHERE run_id = '2024-06-03-Vt4QmZ81Lc'),
db AS (SELECT * FROM sql_details WHERE run_id = '2024-06-10-Jw9XbE27Ns'),
sd AS (
  SELECT count(*) AS n FROM da FULL OUTER JOIN db ON da.query_hash = db.query_hash
  WHERE da.run_id IS NULL OR db.run_id IS NULL OR da.status IS DISTINCT FROM db.status),
rd AS (
  SELECT count(*) AS n FROM (
    SELECT model, query_name, query_hash, status, session_id, rownumber, row_hash FROM da
    WHERE NOT EXISTS (SELECT 1 FROM db WHERE db.row_hash = da.row_hash)
    UNION
    SELECT model, query_name, query_hash, status, session_id, rownumber, row_hash FROM db
    WHERE NOT EXISTS (SELECT 1 FROM da WHERE da.row_hash = db.row_hash))),
fq AS (
  SELECT count(*) AS n FROM sql_headers
  WHERE run_id IN ('2024-06-03-Vt4QmZ81Lc', '2024-06-10-Jw9XbE27Ns') AND status = 'FAILED'),
ph AS (
  SELECT count(*) AS g, min(c) AS lo, max(c) AS hi FROM (
    SELECT run_id, model, count(query_name) AS c FROM sql_headers
    WHERE run_id IN ('2024-06-03-Vt4QmZ81Lc', '2024-06-10-Jw9XbE27Ns') GROUP BY run_id, model)),
pd AS (
  SELECT count(*) AS g, min(c) AS lo, max(c) AS hi FROM (
    SELECT run_id, model, count(query_name) AS c FROM sql_details
    WHERE run_id IN ('2024-06-03-Vt4QmZ81Lc', '2024-06-10-Jw9XbE27Ns') GROUP BY run_id, model)),
checks AS (
  SELECT 'failed_queries' AS check_name, (SELECT n FROM fq) AS violations
  UNION ALL SELECT 'status_diff', (SELECT n FROM sd)
  UNION ALL SELECT 'count_parity_headers', (SELECT CASE WHEN g = 2 AND lo = hi THEN 0 ELSE g END FROM ph)
  UNION ALL SELECT 'count_parity_details', (SELECT CASE WHEN g = 2 AND lo = hi THEN 0 ELSE g END FROM pd)
  UNION ALL SELECT 'row_diff', (SELECT n FROM rd)
  UNION ALL SELECT 'latency_diff', (SELECT n FROM lat))
SELECT check_name, violations, violations = 0 AS passed FROM checks
UNION ALL
SELECT 'overall', count(*) FILTER (WHERE violations > 0), count(*) FILTER (WHERE violations > 0) = 0 FROM checks
