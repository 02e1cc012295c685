-- Reference SQL (DuckDB) for category_campaign_reach: reach and conversions per taxonomy category and campaign.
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
nodes AS (
  SELECT 'segment' AS record_type, CAST(segment AS VARCHAR) AS segment, segment_name, segment_description,
         string_split(segment_name, ' > ') AS lv
  FROM segment_taxonomy WHERE segment_name IS NOT NULL
),
nodes2 AS (SELECT *, lv[1] AS category, CAST(len(lv) AS INTEGER) AS depth, lv[1] AS l1, lv[2] AS l2, lv[3] AS l3, lv[4] AS l4, lv[5] AS l5 FROM nodes),
edges AS (
  SELECT p.segment AS parent_segment, c.segment AS child_segment, p.category
  FROM nodes2 p JOIN nodes2 c
  ON c.depth = p.depth + 1 AND starts_with(c.segment_name, p.segment_name || ' > ')
   AND position(' > ' IN substr(c.segment_name, length(p.segment_name) + 4)) = 0
),
taxm AS (
  SELECT DISTINCT b.household_id, CAST(m.segment AS VARCHAR) AS segment_id, m.id_type, 'taxonomy' AS segment_source
  FROM segment_members m JOIN bridge b ON b.identity = m.identity AND b.id_type = m.id_type
  WHERE starts_with(m.active_status, 'true') AND CAST(m.segment AS VARCHAR) IN (SELECT segment FROM nodes2)
),
ipm AS (SELECT DISTINCT b.household_id, t.segment_id, 'ip' AS segment_source FROM tv_segments t JOIN bridge b ON b.id_type = 'ip' AND b.identity = t.ip_address),
snap AS (SELECT device_id, audience_name FROM device_audience_feed WHERE audience_name IS NOT NULL),
devm AS (SELECT DISTINCT b.household_id, s.audience_name AS segment_id, 'device' AS segment_source FROM snap s JOIN bridge b ON b.identity = s.device_id),
perm AS (SELECT DISTINCT r.household_id, p.persona_code AS segment_id, 'persona' AS segment_source
         FROM rep r JOIN consumer_profiles p ON p.person_id = r.person_id WHERE p.persona_code IN (SELECT persona_code FROM persona_codes)),
fact AS (
  SELECT DISTINCT household_id, segment_id, segment_source FROM taxm
  UNION ALL SELECT * FROM ipm UNION ALL SELECT * FROM devm UNION ALL SELECT * FROM perm
),
dict AS (
  SELECT segment AS segment_id, concat_ws(', ', l1, l2, l3, l4, l5) AS segment_name, l1 AS segment_l1, l2 AS segment_l2,
         l3 AS segment_l3, l4 AS segment_l4, l5 AS segment_l5, segment_description, 'taxonomy' AS segment_source FROM nodes2
  UNION ALL SELECT DISTINCT segment_id, regexp_replace(regexp_replace(replace(replace(lower(segment_name), ' ', '-'), '&', 'and'), '\s*/\s*', '/', 'g'), '\s*-\s*', '-', 'g'), NULL, NULL, NULL, NULL, NULL, NULL, 'ip' FROM tv_segments
  UNION ALL SELECT DISTINCT audience_name, regexp_replace(regexp_replace(replace(replace(lower(audience_name), ' ', '-'), '&', 'and'), '\s*/\s*', '/', 'g'), '\s*-\s*', '-', 'g'), NULL, NULL, NULL, NULL, NULL, NULL, 'device' FROM snap
  UNION ALL SELECT persona_code, persona_name, NULL, NULL, NULL, NULL, NULL, persona_name, 'persona' FROM persona_codes
),
cm AS (SELECT DISTINCT f.household_id, d.segment_l1 AS category FROM fact f JOIN dict d ON d.segment_id = f.segment_id AND d.segment_source = 'taxonomy'
       WHERE f.segment_source = 'taxonomy'),
hc AS (SELECT campaign_id, household_id, max(CAST(has_conversion AS INTEGER)) AS conv FROM expo WHERE campaign_id IS NOT NULL GROUP BY 1, 2)
SELECT c.category, h.campaign_id, CAST(count(*) AS BIGINT) AS reached, CAST(count(*) FILTER (WHERE conv = 1) AS BIGINT) AS converted
FROM hc h JOIN cm c USING (household_id) GROUP BY 1, 2
