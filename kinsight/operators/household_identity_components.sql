-- Reference SQL (DuckDB) for household_identity_components: components by recursive reachability over shared device identities.
WITH RECURSIVE
bridge AS (SELECT DISTINCT identity, id_type, hh_id AS household_id FROM id_links WHERE id_type IN ('ctv', 'idfa', 'aaid') AND identity IS NOT NULL),
hh AS (SELECT DISTINCT hh_id AS household_id FROM id_links),
pairs AS (SELECT DISTINCT a.household_id AS h1, b.household_id AS h2 FROM bridge a JOIN bridge b ON a.identity = b.identity AND a.id_type = b.id_type),
reach(h, r) AS (
  SELECT household_id, household_id FROM hh
  UNION
  SELECT reach.h, pairs.h2 FROM reach JOIN pairs ON pairs.h1 = reach.r
),
comp AS (SELECT h AS household_id, min(r) AS component_id FROM reach GROUP BY h)
SELECT household_id, component_id, CAST(count(*) OVER (PARTITION BY component_id) AS BIGINT) AS component_size FROM comp
