-- Reference SQL (DuckDB) for taxonomy_memberships: active known-segment memberships resolved by identity and type.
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
taxm AS (
  SELECT DISTINCT b.household_id, CAST(m.segment AS VARCHAR) AS segment_id, m.id_type, 'taxonomy' AS segment_source
  FROM segment_members m JOIN bridge b ON b.identity = m.identity AND b.id_type = m.id_type
  WHERE starts_with(m.active_status, 'true') AND CAST(m.segment AS VARCHAR) IN (SELECT segment FROM nodes2)
)
SELECT * FROM taxm
