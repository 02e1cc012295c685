-- Reference SQL (DuckDB) for prefilter_memberships: feed rows whose identity and type are bridge edges.
WITH bridge AS (SELECT DISTINCT identity, id_type, hh_id AS household_id, hh_id FROM id_links WHERE id_type IN ('ip', 'ctv', 'idfa', 'aaid'))
SELECT m.* FROM segment_members m WHERE EXISTS (SELECT 1 FROM bridge b WHERE b.identity = m.identity AND b.id_type = m.id_type)
