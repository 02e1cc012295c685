-- Reference SQL (DuckDB) for legacy_any_id_resolution: any-edge match on device or IP, then distinct.
WITH bridge AS (SELECT DISTINCT identity, id_type, hh_id AS household_id, hh_id FROM id_links WHERE id_type IN ('ip', 'ctv', 'idfa', 'aaid'))
SELECT DISTINCT b.household_id, c.campaign_id, c.partner_campaign_id
FROM conversion_events c JOIN bridge b ON b.identity = c.maid OR b.identity = c.ip
