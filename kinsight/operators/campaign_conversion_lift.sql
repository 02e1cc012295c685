-- Reference SQL (DuckDB) for campaign_conversion_lift: every household against every campaign.
WITH bridge AS (SELECT DISTINCT identity, id_type, hh_id AS household_id, hh_id FROM id_links WHERE id_type IN ('ip', 'ctv', 'idfa', 'aaid')),
rep AS (SELECT hh_id AS household_id, min(person_id) AS person_id FROM id_links GROUP BY hh_id),
st AS (SELECT DISTINCT rep.household_id, p.state_code AS state FROM rep LEFT JOIN consumer_profiles p ON p.person_id = rep.person_id),
imp AS (SELECT * FROM ad_impressions WHERE transaction_id IS NOT NULL),
cand AS (
  SELECT i.transaction_id, i.campaign_id, i.event_date, i.ip_address, i.device_id, upper(i.visitor_state_province) AS ust,
         i.delivered_at, 0 AS tier, b.household_id, CASE WHEN upper(i.visitor_state_province) = s.state THEN 0 ELSE 1 END AS miss
  FROM imp i JOIN bridge b ON b.id_type = 'ip' AND b.identity = i.ip_address JOIN st s ON s.household_id = b.household_id
  UNION ALL
  SELECT i.transaction_id, i.campaign_id, i.event_date, i.ip_address, i.device_id, upper(i.visitor_state_province),
         i.delivered_at, 1, b.household_id, CASE WHEN upper(i.visitor_state_province) = s.state THEN 0 ELSE 1 END
  FROM imp i JOIN bridge b ON b.id_type <> 'ip' AND b.identity = i.device_id JOIN st s ON s.household_id = b.household_id
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY tier, miss, household_id,
      campaign_id NULLS FIRST, event_date NULLS FIRST, ip_address NULLS FIRST, device_id NULLS FIRST, ust NULLS FIRST,
      delivered_at, event_date) AS rn
  FROM cand
),
res AS (SELECT transaction_id, household_id, event_date FROM ranked WHERE rn = 1),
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
reach AS (SELECT DISTINCT i.campaign_id, r.household_id FROM imp i JOIN res r USING (transaction_id) WHERE i.campaign_id IS NOT NULL),
camp AS (SELECT DISTINCT campaign_id FROM reach),
grid AS (
  SELECT camp.campaign_id, h.household_id, reach.household_id IS NOT NULL AS seen, conv.household_id IS NOT NULL AS bought
  FROM camp CROSS JOIN (SELECT DISTINCT hh_id AS household_id FROM id_links) h
  LEFT JOIN reach ON reach.campaign_id = camp.campaign_id AND reach.household_id = h.household_id
  LEFT JOIN conv ON conv.campaign_id = camp.campaign_id AND conv.household_id = h.household_id
),
n AS (
  SELECT campaign_id, count(*) FILTER (seen) AS exposed_households, count(*) FILTER (seen AND bought) AS exposed_converted,
         count(*) FILTER (NOT seen) AS unexposed_households, count(*) FILTER (NOT seen AND bought) AS unexposed_converted
  FROM grid GROUP BY 1
)
SELECT *, CASE WHEN unexposed_converted > 0 THEN (exposed_converted / exposed_households) / (unexposed_converted / unexposed_households) END AS lift
FROM n
