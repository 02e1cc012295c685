-- Reference SQL (DuckDB) for campaign_state_match: per-campaign tier counts and in-state share of winners.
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
w AS (SELECT * FROM ranked WHERE rn = 1)
SELECT campaign_id, CAST(count(*) AS BIGINT) AS transactions,
  CAST(count(*) FILTER (WHERE tier = 0) AS BIGINT) AS ip_matched,
  CAST(count(*) FILTER (WHERE tier = 1) AS BIGINT) AS device_matched,
  CAST(count(*) FILTER (WHERE miss = 0) AS BIGINT) AS in_state,
  count(*) FILTER (WHERE miss = 0) / count(*) AS in_state_share
FROM w GROUP BY campaign_id
