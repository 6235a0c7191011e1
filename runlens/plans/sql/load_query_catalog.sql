-- One row per catalog record after the header line: name, optional id, text with quotes unescaped, and its hash.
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
  FROM f)
SELECT file_name, seq, v[1] AS query_name,
       CASE WHEN n = 3 THEN nullif(v[2], '') END AS source_query_id,
       coalesce(CASE WHEN n = 3 THEN v[3] ELSE v[2] END, '') AS query_text,
       sha256(coalesce(CASE WHEN n = 3 THEN v[3] ELSE v[2] END, '')) AS query_hash
FROM u
