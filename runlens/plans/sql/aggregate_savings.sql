-- Aggregate tables named in subqueries: executions served, and their time with and without the aggregate.
WITH eligible AS (
  SELECT q.query_id, q.query_language, q.query_text, p.cube_name, epoch_us(p.planning_started) AS s, epoch_us(r.finished) AS f
  FROM queries q
  JOIN queries_planned p ON p.query_id = q.query_id
  JOIN query_results r ON r.query_id = q.query_id
  WHERE q.service = 'user-query' AND r.succeeded
    AND p.planning_started > TIMESTAMPTZ '2024-04-02 00:00:00+00'
    AND length(q.query_text) > 1
    AND NOT starts_with(q.query_text, '/* Virtual query to get the members of a level */')
    AND NOT starts_with(q.query_text, '-- statement does not return rows')
), words AS (
  SELECT query_id, lower(unnest(regexp_extract_all(subquery_text, '[A-Za-z0-9_-]+'))) AS word FROM subqueries
), named AS (
  SELECT DISTINCT query_id, word AS aggregate FROM words WHERE regexp_matches(word, '^as[_-]agg[_-]')
), baseline AS (
  SELECT query_language, cube_name, query_text, avg(f - s) / 1e6 AS seconds
  FROM eligible
  WHERE query_id IN (SELECT query_id FROM subqueries WHERE subquery_text IS NOT NULL)
    AND query_id NOT IN (SELECT query_id FROM named)
  GROUP BY ALL
)
SELECT e.cube_name, aggregate, count(*) AS executions, count(DISTINCT e.query_text) AS texts,
       count(f - s + b.seconds) AS compared,
       sum(CASE WHEN b.seconds IS NOT NULL THEN f - s END) / 1e6 AS seconds_with,
       sum(CASE WHEN f IS NOT NULL THEN b.seconds END) AS seconds_without
FROM eligible e JOIN named USING (query_id)
LEFT JOIN baseline b ON (b.query_language, b.cube_name, b.query_text) = (e.query_language, e.cube_name, e.query_text)
GROUP BY e.cube_name, aggregate
