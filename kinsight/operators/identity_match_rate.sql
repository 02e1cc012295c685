-- Reference SQL (DuckDB) for identity_match_rate: share of each feed's distinct identities that resolve.
WITH bridge AS (SELECT DISTINCT identity, id_type, hh_id AS household_id, hh_id FROM id_links WHERE id_type IN ('ip', 'ctv', 'idfa', 'aaid')),
d AS (SELECT DISTINCT device_id AS id FROM device_audience_feed WHERE device_id IS NOT NULL),
t AS (SELECT DISTINCT ip_address AS id FROM tv_segments WHERE ip_address IS NOT NULL),
s AS (SELECT DISTINCT identity, id_type FROM segment_members),
c AS (SELECT DISTINCT maid AS id FROM conversion_events WHERE maid IS NOT NULL),
r AS (
  SELECT 'device_audience_feed' AS feed, count(*) AS identities, count(*) FILTER (WHERE id IN (SELECT identity FROM bridge WHERE identity IS NOT NULL)) AS matched FROM d
  UNION ALL SELECT 'tv_segments', count(*), count(*) FILTER (WHERE id IN (SELECT identity FROM bridge WHERE id_type = 'ip' AND identity IS NOT NULL)) FROM t
  UNION ALL SELECT 'segment_members', count(*), count(*) FILTER (WHERE EXISTS (SELECT 1 FROM bridge b WHERE b.identity = s.identity AND b.id_type = s.id_type)) FROM s
  UNION ALL SELECT 'conversion_events', count(*), count(*) FILTER (WHERE id IN (SELECT identity FROM bridge WHERE id_type <> 'ip' AND identity IS NOT NULL)) FROM c
)
SELECT feed, CAST(identities AS BIGINT) AS identities, CAST(matched AS BIGINT) AS matched, matched / identities AS match_rate FROM r
