-- Reference SQL (DuckDB) for conversion_match_breakdown: feed rows and resolved pairs per outcome.
WITH bridge AS (SELECT DISTINCT identity, id_type, hh_id AS household_id, hh_id FROM id_links WHERE id_type IN ('ip', 'ctv', 'idfa', 'aaid')),
c AS (SELECT * FROM conversion_events),
p1 AS (SELECT b.household_id, c.campaign_id, c.partner_campaign_id, 1 AS match_priority
       FROM c JOIN bridge b ON b.id_type <> 'ip' AND b.identity = c.maid),
p2 AS (SELECT b.household_id, c.campaign_id, c.partner_campaign_id, 2 AS match_priority
       FROM c JOIN bridge b ON b.id_type = 'ip' AND b.identity = c.ip
       WHERE NOT EXISTS (SELECT 1 FROM bridge d WHERE d.id_type <> 'ip' AND d.identity = c.maid)),
allc AS (SELECT * FROM p1 UNION ALL SELECT * FROM p2),
conv AS (
  SELECT household_id, campaign_id, partner_campaign_id, CAST(match_priority AS INTEGER) AS match_priority FROM (
    SELECT *, row_number() OVER (PARTITION BY household_id, campaign_id ORDER BY match_priority, partner_campaign_id NULLS FIRST) AS rn
    FROM allc) WHERE rn = 1
),
rows AS (SELECT CASE WHEN EXISTS (SELECT 1 FROM bridge d WHERE d.id_type <> 'ip' AND d.identity = c.maid) THEN 'device'
                     WHEN EXISTS (SELECT 1 FROM bridge d WHERE d.id_type = 'ip' AND d.identity = c.ip) THEN 'ip'
                     ELSE 'unmatched' END AS outcome FROM c),
o AS (SELECT * FROM (VALUES ('device', 1), ('ip', 2), ('unmatched', 0)) v(outcome, prio))
SELECT o.outcome, CAST((SELECT count(*) FROM rows r WHERE r.outcome = o.outcome) AS BIGINT) AS feed_rows,
       CAST((SELECT count(*) FROM conv WHERE conv.match_priority = o.prio) AS BIGINT) AS household_campaigns
FROM o
