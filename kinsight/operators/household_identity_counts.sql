-- Reference SQL (DuckDB) for household_identity_counts: distinct identities per type and household.
WITH bridge AS (SELECT DISTINCT identity, id_type, hh_id AS household_id, hh_id FROM id_links WHERE id_type IN ('ip', 'ctv', 'idfa', 'aaid'))
SELECT h.hh_id AS household_id,
  CAST(count(DISTINCT CASE WHEN b.id_type = 'ip' THEN b.identity END) AS BIGINT) AS ip_ids,
  CAST(count(DISTINCT CASE WHEN b.id_type = 'ctv' THEN b.identity END) AS BIGINT) AS ctv_ids,
  CAST(count(DISTINCT CASE WHEN b.id_type = 'idfa' THEN b.identity END) AS BIGINT) AS idfa_ids,
  CAST(count(DISTINCT CASE WHEN b.id_type = 'aaid' THEN b.identity END) AS BIGINT) AS aaid_ids
FROM (SELECT DISTINCT hh_id FROM id_links) h LEFT JOIN bridge b ON b.household_id = h.hh_id GROUP BY h.hh_id
