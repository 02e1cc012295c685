-- Reference SQL (DuckDB) for exposure_merge_upsert: delta rows plus target rows whose key the delta lacks.
WITH bridge_t AS (SELECT DISTINCT identity, id_type, hh_id AS household_id, hh_id FROM id_links WHERE id_type IN ('ip', 'ctv', 'idfa', 'aaid')),
rep_t AS (SELECT hh_id AS household_id, min(person_id) AS person_id FROM id_links GROUP BY hh_id),
st_t AS (SELECT DISTINCT rep_t.household_id, p.state_code AS state FROM rep_t LEFT JOIN consumer_profiles p ON p.person_id = rep_t.person_id),
imp_t AS (SELECT * FROM ad_impressions WHERE transaction_id IS NOT NULL AND event_date <= DATE '2026-06-15'),
cand_t AS (
  SELECT i.transaction_id, i.campaign_id, i.event_date, i.ip_address, i.device_id, upper(i.visitor_state_province) AS ust,
         i.delivered_at, 0 AS tier, b.household_id, CASE WHEN upper(i.visitor_state_province) = s.state THEN 0 ELSE 1 END AS miss
  FROM imp_t i JOIN bridge_t b ON b.id_type = 'ip' AND b.identity = i.ip_address JOIN st_t s ON s.household_id = b.household_id
  UNION ALL
  SELECT i.transaction_id, i.campaign_id, i.event_date, i.ip_address, i.device_id, upper(i.visitor_state_province),
         i.delivered_at, 1, b.household_id, CASE WHEN upper(i.visitor_state_province) = s.state THEN 0 ELSE 1 END
  FROM imp_t i JOIN bridge_t b ON b.id_type <> 'ip' AND b.identity = i.device_id JOIN st_t s ON s.household_id = b.household_id
),
ranked_t AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY tier, miss, household_id,
      campaign_id NULLS FIRST, event_date NULLS FIRST, ip_address NULLS FIRST, device_id NULLS FIRST, ust NULLS FIRST,
      delivered_at, event_date) AS rn
  FROM cand_t
),

c_t AS (SELECT * FROM conversion_events),
p1_t AS (SELECT b.household_id, c_t.campaign_id, c_t.partner_campaign_id, 1 AS match_priority
       FROM c_t JOIN bridge_t b ON b.id_type <> 'ip' AND b.identity = c_t.maid),
p2_t AS (SELECT b.household_id, c_t.campaign_id, c_t.partner_campaign_id, 2 AS match_priority
       FROM c_t JOIN bridge_t b ON b.id_type = 'ip' AND b.identity = c_t.ip
       WHERE NOT EXISTS (SELECT 1 FROM bridge_t d WHERE d.id_type <> 'ip' AND d.identity = c_t.maid)),
allc_t AS (SELECT * FROM p1_t UNION ALL SELECT * FROM p2_t),
conv_t AS (
  SELECT household_id, campaign_id, partner_campaign_id, CAST(match_priority AS INTEGER) AS match_priority FROM (
    SELECT *, row_number() OVER (PARTITION BY household_id, campaign_id ORDER BY match_priority, partner_campaign_id NULLS FIRST) AS rn
    FROM allc_t) WHERE rn = 1
),
expo_t AS (
  SELECT r.household_id, cv.partner_campaign_id, cv.household_id IS NOT NULL AS has_conversion,
         r.transaction_id, i.ad_unit_id, i.event_start_time, i.event_end_time, i.ip_address, i.device_id, i.platform_group,
         i.campaign_id, i.placement_id, i.creative_id, i.creative_duration, i.revenue, i.net_value, i.visitor_city,
         i.visitor_state_province, i.visitor_postal_code, i.visitor_country, i.site_id, i.raw_user_agent,
         i.matched_targeting_items, i.delivered_at, i.event_date
  FROM (SELECT * FROM ranked_t WHERE rn = 1) r
  JOIN (SELECT *, row_number() OVER (PARTITION BY transaction_id, ip_address, device_id, upper(visitor_state_province), campaign_id, event_date
                                     ORDER BY delivered_at NULLS FIRST, ad_unit_id NULLS FIRST, event_start_time NULLS FIRST, event_end_time NULLS FIRST, ip_address NULLS FIRST, device_id NULLS FIRST, platform_group NULLS FIRST, campaign_id NULLS FIRST, placement_id NULLS FIRST, creative_id NULLS FIRST, creative_duration NULLS FIRST, revenue NULLS FIRST, net_value NULLS FIRST, visitor_city NULLS FIRST, visitor_state_province NULLS FIRST, visitor_postal_code NULLS FIRST, visitor_country NULLS FIRST, site_id NULLS FIRST, raw_user_agent NULLS FIRST, matched_targeting_items NULLS FIRST, event_date NULLS FIRST) AS k FROM imp_t) i
    ON i.transaction_id = r.transaction_id AND i.ip_address IS NOT DISTINCT FROM r.ip_address
   AND i.device_id IS NOT DISTINCT FROM r.device_id AND upper(i.visitor_state_province) IS NOT DISTINCT FROM r.ust
   AND i.campaign_id IS NOT DISTINCT FROM r.campaign_id AND i.event_date IS NOT DISTINCT FROM r.event_date AND i.k = 1
  LEFT JOIN conv_t cv ON cv.household_id = r.household_id AND cv.campaign_id = i.campaign_id
),
bridge_d AS (SELECT DISTINCT identity, id_type, hh_id AS household_id, hh_id FROM id_links WHERE id_type IN ('ip', 'ctv', 'idfa', 'aaid')),
rep_d AS (SELECT hh_id AS household_id, min(person_id) AS person_id FROM id_links GROUP BY hh_id),
st_d AS (SELECT DISTINCT rep_d.household_id, p.state_code AS state FROM rep_d LEFT JOIN consumer_profiles p ON p.person_id = rep_d.person_id),
imp_d AS (SELECT * FROM ad_impressions WHERE transaction_id IS NOT NULL AND event_date >= DATE '2026-06-14'),
cand_d AS (
  SELECT i.transaction_id, i.campaign_id, i.event_date, i.ip_address, i.device_id, upper(i.visitor_state_province) AS ust,
         i.delivered_at, 0 AS tier, b.household_id, CASE WHEN upper(i.visitor_state_province) = s.state THEN 0 ELSE 1 END AS miss
  FROM imp_d i JOIN bridge_d b ON b.id_type = 'ip' AND b.identity = i.ip_address JOIN st_d s ON s.household_id = b.household_id
  UNION ALL
  SELECT i.transaction_id, i.campaign_id, i.event_date, i.ip_address, i.device_id, upper(i.visitor_state_province),
         i.delivered_at, 1, b.household_id, CASE WHEN upper(i.visitor_state_province) = s.state THEN 0 ELSE 1 END
  FROM imp_d i JOIN bridge_d b ON b.id_type <> 'ip' AND b.identity = i.device_id JOIN st_d s ON s.household_id = b.household_id
),
ranked_d AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY tier, miss, household_id,
      campaign_id NULLS FIRST, event_date NULLS FIRST, ip_address NULLS FIRST, device_id NULLS FIRST, ust NULLS FIRST,
      delivered_at, event_date) AS rn
  FROM cand_d
),

c_d AS (SELECT * FROM conversion_events),
p1_d AS (SELECT b.household_id, c_d.campaign_id, c_d.partner_campaign_id, 1 AS match_priority
       FROM c_d JOIN bridge_d b ON b.id_type <> 'ip' AND b.identity = c_d.maid),
p2_d AS (SELECT b.household_id, c_d.campaign_id, c_d.partner_campaign_id, 2 AS match_priority
       FROM c_d JOIN bridge_d b ON b.id_type = 'ip' AND b.identity = c_d.ip
       WHERE NOT EXISTS (SELECT 1 FROM bridge_d d WHERE d.id_type <> 'ip' AND d.identity = c_d.maid)),
allc_d AS (SELECT * FROM p1_d UNION ALL SELECT * FROM p2_d),
conv_d AS (
  SELECT household_id, campaign_id, partner_campaign_id, CAST(match_priority AS INTEGER) AS match_priority FROM (
    SELECT *, row_number() OVER (PARTITION BY household_id, campaign_id ORDER BY match_priority, partner_campaign_id NULLS FIRST) AS rn
    FROM allc_d) WHERE rn = 1
),
expo_d AS (
  SELECT r.household_id, cv.partner_campaign_id, cv.household_id IS NOT NULL AS has_conversion,
         r.transaction_id, i.ad_unit_id, i.event_start_time, i.event_end_time, i.ip_address, i.device_id, i.platform_group,
         i.campaign_id, i.placement_id, i.creative_id, i.creative_duration, i.revenue, i.net_value, i.visitor_city,
         i.visitor_state_province, i.visitor_postal_code, i.visitor_country, i.site_id, i.raw_user_agent,
         i.matched_targeting_items, i.delivered_at, i.event_date
  FROM (SELECT * FROM ranked_d WHERE rn = 1) r
  JOIN (SELECT *, row_number() OVER (PARTITION BY transaction_id, ip_address, device_id, upper(visitor_state_province), campaign_id, event_date
                                     ORDER BY delivered_at NULLS FIRST, ad_unit_id NULLS FIRST, event_start_time NULLS FIRST, event_end_time NULLS FIRST, ip_address NULLS FIRST, device_id NULLS FIRST, platform_group NULLS FIRST, campaign_id NULLS FIRST, placement_id NULLS FIRST, creative_id NULLS FIRST, creative_duration NULLS FIRST, revenue NULLS FIRST, net_value NULLS FIRST, visitor_city NULLS FIRST, visitor_state_province NULLS FIRST, visitor_postal_code NULLS FIRST, visitor_country NULLS FIRST, site_id NULLS FIRST, raw_user_agent NULLS FIRST, matched_targeting_items NULLS FIRST, event_date NULLS FIRST) AS k FROM imp_d) i
    ON i.transaction_id = r.transaction_id AND i.ip_address IS NOT DISTINCT FROM r.ip_address
   AND i.device_id IS NOT DISTINCT FROM r.device_id AND upper(i.visitor_state_province) IS NOT DISTINCT FROM r.ust
   AND i.campaign_id IS NOT DISTINCT FROM r.campaign_id AND i.event_date IS NOT DISTINCT FROM r.event_date AND i.k = 1
  LEFT JOIN conv_d cv ON cv.household_id = r.household_id AND cv.campaign_id = i.campaign_id
)
SELECT transaction_id, household_id, campaign_id, has_conversion, partner_campaign_id, event_date FROM expo_d
UNION ALL
SELECT transaction_id, household_id, campaign_id, has_conversion, partner_campaign_id, event_date FROM expo_t x
WHERE NOT EXISTS (SELECT 1 FROM expo_d y WHERE y.transaction_id = x.transaction_id AND y.household_id = x.household_id)
