-- Reference SQL (DuckDB) for shared_identity_report: identities with two or more households.
WITH bridge AS (SELECT DISTINCT identity, id_type, hh_id AS household_id, hh_id FROM id_links WHERE id_type IN ('ip', 'ctv', 'idfa', 'aaid'))
SELECT identity, id_type, CAST(count(DISTINCT household_id) AS BIGINT) AS households FROM bridge
WHERE identity IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT household_id) > 1
