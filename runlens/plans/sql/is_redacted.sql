-- Whether no response of the baseline run has a body hash other than NULL or REDACTED.
SELECT '2024-06-03-Vt4QmZ81Lc' AS run_id,
       count(*) FILTER (WHERE soap_body_hash IS NOT NULL AND soap_body_hash <> 'REDACTED') = 0 AS redacted
FROM xmla_responses WHERE run_id = '2024-06-03-Vt4QmZ81Lc'
