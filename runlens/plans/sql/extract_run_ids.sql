-- Distinct run ids each log file mentions, ranked by first occurrence (line, then position in the line).
WITH x AS (
  SELECT log_file, line_no, regexp_extract_all(line, 'runId=''([^'']+)''', 1) AS ids FROM run_log_lines),
y AS (
  SELECT log_file, line_no, unnest(ids) AS run_id, unnest(range(1, len(ids) + 1)) AS pos FROM x),
f AS (
  SELECT log_file, run_id, min(line_no * 1000000 + pos) AS first_seen FROM y GROUP BY log_file, run_id)
SELECT log_file, row_number() OVER (PARTITION BY log_file ORDER BY first_seen) AS ordinal, run_id FROM f
