-- Per query hash and row hash, occurrences in each run where they differ.
SELECT query_hash, row_hash,
       count(*) FILTER (WHERE run_id = '2024-06-03-Vt4QmZ81Lc') AS count_a,
       count(*) FILTER (WHERE run_id = '2024-06-10-Jw9XbE27Ns') AS count_b,
       CASE WHEN count(*) FILTER (WHERE run_id = '2024-06-10-Jw9XbE27Ns') = 0 THEN 'a_only'
            WHEN count(*) FILTER (WHERE run_id = '2024-06-03-Vt4QmZ81Lc') = 0 THEN 'b_only'
            ELSE 'both' END AS side
FROM sql_details WHERE run_id IN ('2024-06-03-Vt4QmZ81Lc', '2024-06-10-Jw9XbE27Ns')
GROUP BY query_hash, row_hash
HAVING count(*) FILTER (WHERE run_id = '2024-06-03-Vt4QmZ81Lc')
    <> count(*) FILTER (WHERE run_id = '2024-06-10-Jw9XbE27Ns')
