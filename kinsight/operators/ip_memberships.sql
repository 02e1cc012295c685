-- Reference SQL (DuckDB) for ip_memberships: TV segments through IP edges.
WITH bridge AS (SELECT DISTINCT identity, id_type, hh_id AS household_id, hh_id FROM id_links WHERE id_type IN ('ip', 'ctv', 'idfa', 'aaid'))
SELECT DISTINCT b.household_id, t.segment_id, 'ip' AS segment_source FROM tv_segments t JOIN bridge b ON b.id_type = 'ip' AND b.identity = t.ip_address
