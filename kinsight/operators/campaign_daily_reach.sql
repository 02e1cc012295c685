-- Reference SQL (DuckDB) for campaign_daily_reach: daily and cumulative distinct households per campaign.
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
expo AS (
  SELECT r.household_id, cv.partner_campaign_id, cv.household_id IS NOT NULL AS has_conversion,
         r.transaction_id, i.ad_unit_id, i.event_start_time, i.event_end_time, i.ip_address, i.device_id, i.platform_group,
         i.campaign_id, i.placement_id, i.creative_id, i.creative_duration, i.revenue, i.net_value, i.visitor_city,
         i.visitor_state_province, i.visitor_postal_code, i.visitor_country, i.site_id, i.raw_user_agent,
         i.matched_targeting_items, i.delivered_at, i.event_date
  FROM (SELECT * FROM ranked WHERE rn = 1) r
  JOIN (SELECT *, row_number() OVER (PARTITION BY transaction_id, ip_address, device_id, upper(visitor_state_province), campaign_id, event_date
                                     ORDER BY delivered_at NULLS FIRST, ad_unit_id NULLS FIRST, event_start_time NULLS FIRST, event_end_time NULLS FIRST, ip_address NULLS FIRST, device_id NULLS FIRST, platform_group NULLS FIRST, campaign_id NULLS FIRST, placement_id NULLS FIRST, creative_id NULLS FIRST, creative_duration NULLS FIRST, revenue NULLS FIRST, net_value NULLS FIRST, visitor_city NULLS FIRST, visitor_state_province NULLS FIRST, visitor_postal_code NULLS FIRST, visitor_country NULLS FIRST, site_id NULLS FIRST, raw_user_agent NULLS FIRST, matched_targeting_items NULLS FIRST, event_date NULLS FIRST) AS k FROM imp) i
    ON i.transaction_id = r.transaction_id AND i.ip_address IS NOT DISTINCT FROM r.ip_address
   AND i.device_id IS NOT DISTINCT FROM r.device_id AND upper(i.visitor_state_province) IS NOT DISTINCT FROM r.ust
   AND i.campaign_id IS NOT DISTINCT FROM r.campaign_id AND i.event_date IS NOT DISTINCT FROM r.event_date AND i.k = 1
  LEFT JOIN conv cv ON cv.household_id = r.household_id AND cv.campaign_id = i.campaign_id
),
e AS (SELECT * FROM expo WHERE campaign_id IS NOT NULL),
d AS (SELECT campaign_id, event_date, CAST(count(*) AS BIGINT) AS impressions, CAST(count(DISTINCT household_id) AS BIGINT) AS households FROM e GROUP BY 1, 2)
SELECT d.campaign_id, d.event_date, d.impressions, d.households,
  CAST((SELECT count(DISTINCT household_id) FROM e x WHERE x.campaign_id = d.campaign_id AND x.event_date <= d.event_date) AS BIGINT) AS cumulative_households
FROM d
