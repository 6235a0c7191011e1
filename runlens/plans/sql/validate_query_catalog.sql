-- Catalog records with blank texts, names used twice in a file, or one text under several names.
WITH recs AS (
  SELECT file_name, regexp_extract_all(content, '(?:"(?:[^"\\]|\\.|"")*"|[^"\n])+') AS rs FROM catalog_files),
r AS (
  SELECT file_name, unnest(rs) AS record, unnest(range(0, len(rs))) AS pos FROM recs),
f AS (
  SELECT file_name, pos AS seq,
         regexp_extract_all(record, '(?:^|,)("(?:[^"\\]|\\.|"")*"|[^,"]*)', 1) AS fs
  FROM r WHERE pos > 0),
u AS (
  SELECT file_name, seq, len(fs) AS n,
         list_transform(fs, lambda x: CASE WHEN x LIKE '"%"' AND length(x) >= 2
                                      THEN regexp_replace(x[2:length(x) - 1], '\\"|""', '"', 'g')
                                      ELSE x END) AS v
  FROM f),
c AS (
  SELECT file_name, seq, v[1] AS query_name, coalesce(CASE WHEN n = 3 THEN v[3] ELSE v[2] END, '') AS query_text
  FROM u),
w AS (
  SELECT *, regexp_matches(query_text, '^\s*$') AS blank,
         count(*) OVER (PARTITION BY file_name, query_name) AS same_name,
         min(query_name) OVER (PARTITION BY file_name, query_text) AS lo,
         max(query_name) OVER (PARTITION BY file_name, query_text) AS hi
  FROM c)
SELECT file_name, seq, query_name, 'blank_text' AS issue FROM w WHERE blank
UNION ALL
SELECT file_name, seq, query_name, 'duplicate_name' FROM w WHERE same_name > 1
UNION ALL
SELECT file_name, seq, query_name, 'shared_text' FROM w WHERE NOT blank AND lo <> hi
