-- Reference SQL (DuckDB) for last_touch_attribution: all earlier ads of each conversion, ranked.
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
times AS (
  SELECT v.household_id, v.campaign_id, min(c.converted_at) AS converted_at
  FROM conv v JOIN c ON c.campaign_id = v.campaign_id
  WHERE (v.match_priority = 1 AND EXISTS (SELECT 1 FROM bridge b WHERE b.id_type <> 'ip' AND b.identity = c.maid AND b.household_id = v.household_id))
     OR (v.match_priority = 2 AND EXISTS (SELECT 1 FROM bridge b WHERE b.id_type = 'ip' AND b.identity = c.ip AND b.household_id = v.household_id)
         AND NOT EXISTS (SELECT 1 FROM bridge d WHERE d.id_type <> 'ip' AND d.identity = c.maid))
  GROUP BY 1, 2
),
touch AS (
  SELECT t.household_id, t.campaign_id, i.transaction_id, i.event_start_time, i.placement_id, i.creative_id,
         row_number() OVER (PARTITION BY t.household_id, t.campaign_id ORDER BY i.event_start_time DESC, i.transaction_id,
                            i.placement_id NULLS FIRST, i.creative_id NULLS FIRST) AS k
  FROM times t JOIN res r ON r.household_id = t.household_id
  JOIN imp i ON i.transaction_id = r.transaction_id AND i.campaign_id = t.campaign_id AND i.event_start_time <= t.converted_at
),
n AS (SELECT household_id, campaign_id, count(DISTINCT transaction_id) AS touches FROM touch GROUP BY 1, 2)
SELECT t.household_id, t.campaign_id, t.converted_at, coalesce(n.touches, 0) AS touches, u.event_start_time AS touched_at,
       u.transaction_id, u.placement_id, u.creative_id
FROM times t LEFT JOIN n USING (household_id, campaign_id)
LEFT JOIN touch u ON u.household_id = t.household_id AND u.campaign_id = t.campaign_id AND u.k = 1
