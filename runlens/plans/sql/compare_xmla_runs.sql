-- The XMLA regression verdict of the baseline and candidate runs: one row per check and an overall row.
WITH ha AS (SELECT * FROM xmla_headers WHERE run_id = '2024-06-03-Vt4QmZ81Lc'),
hb AS (SELECT * FROM xmla_headers WHERE run_id = '2024-06-10-Jw9XbE27Ns'),
sd AS (
  SELECT count(*) AS n FROM ha FULL OUTER JOIN hb ON ha.query_hash = hb.query_hash
  WHERE ha.run_id IS NULL OR hb.run_id IS NULL OR ha.status IS DISTINCT FROM hb.status),
lat AS (
  SELECT count(*) AS n FROM (
    SELECT CASE WHEN ha.duration_ms <> 0 AND hb.duration_ms IS NOT NULL THEN
             CAST(sign(hb.duration_ms - ha.duration_ms) * ((20000 * abs(hb.duration_ms - ha.duration_ms)
                  + ha.duration_ms) // (2 * ha.duration_ms)) AS DOUBLE) / 100 END AS pct_diff
    FROM ha JOIN hb ON ha.model = hb.model AND ha.query_hash = hb.query_hash AND ha.session_id = hb.session_id)
  WHERE abs(pct_diff) >= 70),
flag AS (
  SELECT count(*) FILTER (WHERE soap_body_hash IS NOT NULL AND soap_body_hash <> 'REDACTED') = 0 AS redacted
  FROM xmla_responses WHERE run_id = '2024-06-03-Vt4QmZ81Lc'),
r AS (
  SELECT run_id, model, query_name, source_query_id, query_hash, status,
         CASE WHEN (SELECT redacted FROM flag) THEN response_hash ELSE soap_body_hash END AS compare_hash
  FROM xmla_responses),
ra AS (SELECT * FROM r WHERE run_id = '2024-06-03-Vt4QmZ81Lc'),
rb AS (SELECT * FROM r WHERE run_id = '2024-06-10-Jw9XbE27Ns'),
rd AS (
  SELECT count(*) AS n FROM (
    SELECT model, query_name, source_query_id, query_hash, status, compare_hash FROM ra
    WHERE NOT EXISTS (SELECT 1 FROM rb WHERE rb.compare_hash = ra.compare_hash)
    UNION
    SELECT model, query_name, source_query_id, query_hash, status, compare_hash FROM rb
    WHERE NOT EXISTS (SELECT 1 FROM ra WHERE ra.compare_hash = rb.compare_hash))),
fq AS (
  SELECT count(*) AS n FROM xmla_headers
  WHERE run_id IN ('2024-06-03-Vt4QmZ81Lc', '2024-06-10-Jw9XbE27Ns') AND status = 'FAILED'),
ph AS (
  SELECT count(*) AS g, min(c) AS lo, max(c) AS hi FROM (
    SELECT run_id, model, count(query_name) AS c FROM xmla_headers
    WHERE run_id IN ('2024-06-03-Vt4QmZ81Lc', '2024-06-10-Jw9XbE27Ns') GROUP BY run_id, model)),
pr AS (
  SELECT count(*) AS g, min(c) AS lo, max(c) AS hi FROM (
    SELECT run_id, model, count(query_name) AS c FROM xmla_responses
    WHERE run_id IN ('2024-06-03-Vt4QmZ81Lc', '2024-06-10-Jw9XbE27Ns') GROUP BY run_id, model)),
checks AS (
  SELECT 'failed_queries' AS check_name, (SELECT n FROM fq) AS violations
  UNION ALL SELECT 'status_diff', (SELECT n FROM sd)
  UNION ALL SELECT 'count_parity_headers', (SELECT CASE WHEN g = 2 AND lo = hi THEN 0 ELSE g END FROM ph)
  UNION ALL SELECT 'count_parity_responses', (SELECT CASE WHEN g = 2 AND lo = hi THEN 0 ELSE g END FROM pr)
  UNION ALL SELECT 'response_diff', (SELECT n FROM rd)
  UNION ALL SELECT 'latency_diff', (SELECT n FROM lat))
SELECT check_name, violations, violations = 0 AS passed FROM checks
UNION ALL
SELECT 'overall', count(*) FILTER (WHERE violations > 0), count(*) FILTER (WHERE violations > 0) = 0 FROM checks
