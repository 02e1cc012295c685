-- Reference SQL (DuckDB) for taxonomy_metadata: nodes with levels plus parent-child edges by path text.
WITH nodes AS (
  SELECT 'segment' AS record_type, CAST(segment AS VARCHAR) AS segment, segment_name, segment_description,
         string_split(segment_name, ' > ') AS lv
  FROM segment_taxonomy WHERE segment_name IS NOT NULL
),
nodes2 AS (SELECT *, lv[1] AS category, CAST(len(lv) AS INTEGER) AS depth, lv[1] AS l1, lv[2] AS l2, lv[3] AS l3, lv[4] AS l4, lv[5] AS l5 FROM nodes),
edges AS (
  SELECT p.segment AS parent_segment, c.segment AS child_segment, p.category
  FROM nodes2 p JOIN nodes2 c
  ON c.depth = p.depth + 1 AND starts_with(c.segment_name, p.segment_name || ' > ')
   AND position(' > ' IN substr(c.segment_name, length(p.segment_name) + 4)) = 0
)
SELECT record_type, segment, segment_name, segment_description, category, depth, l1, l2, l3, l4, l5,
       CAST(NULL AS VARCHAR) AS parent_segment, CAST(NULL AS VARCHAR) AS child_segment FROM nodes2
UNION ALL
SELECT 'parent_child', NULL, NULL, NULL, category, NULL, NULL, NULL, NULL, NULL, NULL, parent_segment, child_segment FROM edges
