-- Reference SQL (DuckDB) for category_leaf_memberships: one category, leaf-filtered per identity and type.
WITH bridge AS (SELECT DISTINCT identity, id_type, hh_id AS household_id, hh_id FROM id_links WHERE id_type IN ('ip', 'ctv', 'idfa', 'aaid')),
nodes AS (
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
cat AS (SELECT * FROM nodes2 WHERE category = 'Retail Shopping'),
held AS (SELECT DISTINCT identity, id_type, CAST(segment AS VARCHAR) AS segment_id FROM segment_members
         WHERE id_type IN ('ip', 'ctv', 'idfa', 'aaid') AND CAST(segment AS VARCHAR) IN (SELECT segment FROM cat)),
leaf AS (SELECT * FROM held h WHERE NOT EXISTS (
  SELECT 1 FROM held k JOIN edges e ON e.child_segment = k.segment_id
  WHERE k.identity = h.identity AND k.id_type = h.id_type AND e.parent_segment = h.segment_id)),
per_type AS (SELECT DISTINCT l.id_type, b.household_id, l.segment_id FROM leaf l JOIN bridge b ON b.identity = l.identity AND b.id_type = l.id_type)
SELECT p.household_id, p.segment_id, concat_ws(', ', c.l1, c.l2, c.l3, c.l4, c.l5) AS segment_name,
       c.l1 AS segment_l1, c.l2 AS segment_l2, c.l3 AS segment_l3, c.l4 AS segment_l4, c.l5 AS segment_l5,
       c.segment_description, 'taxonomy' AS segment_source
FROM per_type p JOIN cat c ON c.segment = p.segment_id
