-- Most queries in flight in each hour of the busiest day per cube and protocol, counted at every start and full hour.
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
), runs AS (
  SELECT cube_name, CASE WHEN query_language = 'sql' THEN 'sql' ELSE 'xmla' END AS protocol, s, f, s // 86400000000 AS d FROM eligible WHERE f > s
), busiest AS (
  SELECT cube_name, protocol, d AS busy FROM runs GROUP BY cube_name, protocol, d
  QUALIFY row_number() OVER (PARTITION BY cube_name, protocol ORDER BY count(*) DESC, d) = 1
), hours AS (
  SELECT cube_name, protocol, busy, unnest(range(24)) AS hour FROM busiest
), instants AS (
  SELECT cube_name, protocol, hour, busy * 86400000000 + hour * 3600000000 AS t FROM hours
  UNION
  SELECT cube_name, protocol, s // 3600000000 % 24, s FROM runs JOIN busiest USING (cube_name, protocol) WHERE d = busy
), levels AS (
  SELECT i.cube_name, i.protocol, i.hour, i.t, count(r.s) AS n
  FROM instants i LEFT JOIN runs r ON r.cube_name = i.cube_name AND r.protocol = i.protocol AND r.s <= i.t AND r.f > i.t
  GROUP BY ALL
)
SELECT h.cube_name, h.protocol, h.hour, DATE '1970-01-01' + CAST(busy AS INTEGER) AS day,
       (SELECT count(*) FROM runs r WHERE r.cube_name = h.cube_name AND r.protocol = h.protocol AND r.d = busy AND r.s // 3600000000 % 24 = h.hour) AS starts,
       (SELECT max(n) FROM levels l WHERE l.cube_name = h.cube_name AND l.protocol = h.protocol AND l.hour = h.hour) AS users
FROM hours h
