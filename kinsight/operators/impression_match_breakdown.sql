-- Reference SQL (DuckDB) for impression_match_breakdown: outcomes per transaction and state overrides, from enumerated candidates.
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
win AS (SELECT transaction_id, tier, household_id FROM ranked WHERE rn = 1),
tiermin AS (SELECT transaction_id, tier, min(household_id) AS mh FROM cand GROUP BY transaction_id, tier),
alltx AS (SELECT DISTINCT transaction_id FROM imp),
res AS (
  SELECT a.transaction_id, CASE w.tier WHEN 0 THEN 'ip' WHEN 1 THEN 'device' ELSE 'dropped' END AS outcome,
         CASE WHEN w.household_id IS NOT NULL AND w.household_id <> t.mh THEN 1 ELSE 0 END AS ov
  FROM alltx a LEFT JOIN win w USING (transaction_id) LEFT JOIN tiermin t ON t.transaction_id = a.transaction_id AND t.tier = w.tier
),
o AS (SELECT * FROM (VALUES ('ip'), ('device'), ('dropped')) v(outcome))
SELECT o.outcome, CAST(count(r.transaction_id) AS BIGINT) AS transactions, CAST(coalesce(sum(r.ov), 0) AS BIGINT) AS state_overrides
FROM o LEFT JOIN res r USING (outcome) GROUP BY o.outcome
