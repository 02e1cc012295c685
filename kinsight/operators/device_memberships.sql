-- Reference SQL (DuckDB) for device_memberships: device audiences through edges of any type.
WITH bridge AS (SELECT DISTINCT identity, id_type, hh_id AS household_id, hh_id FROM id_links WHERE id_type IN ('ip', 'ctv', 'idfa', 'aaid'))
SELECT DISTINCT b.household_id, s.audience_name AS segment_id, 'device' AS segment_source
FROM device_audience_feed s JOIN bridge b ON b.identity = s.device_id WHERE s.audience_name IS NOT NULL
