-- Unique names of the geography members and of their parents.
SELECT 'All' AS level, '[Geography].[All]' AS member_unique_name, NULL AS parent_unique_name,
       '[Geography]' AS hierarchy_unique_name
UNION ALL
SELECT 'Region', '[Geography].[Region].&[' || r_name || ']', '[Geography].[All]', '[Geography]' FROM region
UNION ALL
SELECT 'Nation', '[Geography].[Nation].&[' || n.n_name || ']',
       CASE WHEN r.r_name IS NOT NULL THEN '[Geography].[Region].&[' || r.r_name || ']' END, '[Geography]'
FROM nation n LEFT JOIN region r ON r.r_regionkey = n.n_regionkey
