-- Reference SQL (DuckDB) for taxonomy_ancestor_closure: recursive ancestors over parent-child edges.
WITH RECURSIVE nodes AS (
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
),
clo(segment_id, ancestor_id, distance) AS (
  SELECT child_segment, parent_segment, 1 FROM edges
  UNION
  SELECT c.segment_id, e.parent_segment, c.distance + 1 FROM clo c JOIN edges e ON e.child_segment = c.ancestor_id
)
SELECT DISTINCT segment_id, ancestor_id, CAST(distance AS INTEGER) AS distance FROM clo
