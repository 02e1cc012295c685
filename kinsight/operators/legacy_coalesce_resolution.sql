-- Reference SQL (DuckDB) for legacy_coalesce_resolution: IP households repeated per device edge, else device households.
WITH bridge AS (SELECT DISTINCT identity, id_type, hh_id AS household_id, hh_id FROM id_links WHERE id_type IN ('ip', 'ctv', 'idfa', 'aaid')),
i AS (SELECT transaction_id, ip_address, device_id FROM ad_impressions),
ipm AS (SELECT i.transaction_id, i.device_id, b.household_id FROM i JOIN bridge b ON b.id_type = 'ip' AND b.identity = i.ip_address),
m AS (SELECT identity, count(*) AS n FROM bridge GROUP BY identity)
SELECT ipm.transaction_id, ipm.household_id
FROM ipm LEFT JOIN m ON m.identity = ipm.device_id, range(CAST(greatest(coalesce(m.n, 0), 1) AS BIGINT)) r
UNION ALL
SELECT i.transaction_id, b.household_id FROM i JOIN bridge b ON b.identity = i.device_id
WHERE NOT EXISTS (SELECT 1 FROM bridge x WHERE x.id_type = 'ip' AND x.identity = i.ip_address)
