-- Reference SQL (DuckDB) for audience_by_level: households holding an Automotive segment.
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
),
rep AS (SELECT hh_id AS household_id, min(person_id) AS person_id FROM id_links GROUP BY hh_id),
ipm AS (SELECT DISTINCT b.household_id, t.segment_id, 'ip' AS segment_source FROM tv_segments t JOIN bridge b ON b.id_type = 'ip' AND b.identity = t.ip_address),
snap AS (SELECT device_id, audience_name FROM device_audience_feed WHERE audience_name IS NOT NULL),
devm AS (SELECT DISTINCT b.household_id, s.audience_name AS segment_id, 'device' AS segment_source FROM snap s JOIN bridge b ON b.identity = s.device_id),
perm AS (SELECT DISTINCT r.household_id, p.persona_code AS segment_id, 'persona' AS segment_source
         FROM rep r JOIN consumer_profiles p ON p.person_id = r.person_id WHERE p.persona_code IN (SELECT persona_code FROM persona_codes)),
fact AS (
  SELECT DISTINCT household_id, segment_id, segment_source FROM taxm
  UNION ALL SELECT * FROM ipm UNION ALL SELECT * FROM devm UNION ALL SELECT * FROM perm
),
dict AS (
  SELECT segment AS segment_id, concat_ws(', ', l1, l2, l3, l4, l5) AS segment_name, l1 AS segment_l1, l2 AS segment_l2,
         l3 AS segment_l3, l4 AS segment_l4, l5 AS segment_l5, segment_description, 'taxonomy' AS segment_source FROM nodes2
  UNION ALL SELECT DISTINCT segment_id, regexp_replace(regexp_replace(replace(replace(lower(segment_name), ' ', '-'), '&', 'and'), '\s*/\s*', '/', 'g'), '\s*-\s*', '-', 'g'), NULL, NULL, NULL, NULL, NULL, NULL, 'ip' FROM tv_segments
  UNION ALL SELECT DISTINCT audience_name, regexp_replace(regexp_replace(replace(replace(lower(audience_name), ' ', '-'), '&', 'and'), '\s*/\s*', '/', 'g'), '\s*-\s*', '-', 'g'), NULL, NULL, NULL, NULL, NULL, NULL, 'device' FROM snap
  UNION ALL SELECT persona_code, persona_name, NULL, NULL, NULL, NULL, NULL, persona_name, 'persona' FROM persona_codes
)
SELECT DISTINCT household_id FROM (SELECT household_id FROM fact WHERE segment_source = 'taxonomy' AND segment_id IN (SELECT segment_id FROM dict WHERE segment_source = 'taxonomy' AND segment_l1 = 'Automotive'))
