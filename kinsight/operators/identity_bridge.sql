-- Reference SQL (DuckDB) for identity_bridge: distinct edges of the four bridge types.
WITH bridge AS (SELECT DISTINCT identity, id_type, hh_id AS household_id, hh_id FROM id_links WHERE id_type IN ('ip', 'ctv', 'idfa', 'aaid'))
SELECT * FROM bridge
