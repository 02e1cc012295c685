-- Reference SQL (DuckDB) for creative_repetition: views of each household in order, cut where more than 30 minutes pass.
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
views AS (SELECT DISTINCT i.transaction_id, i.creative_id, i.event_start_time, r.household_id FROM imp i JOIN res r USING (transaction_id)),
cuts AS (SELECT *, event_start_time > lag(event_start_time) OVER w + INTERVAL 30 MINUTE AS opens FROM views
         WINDOW w AS (PARTITION BY household_id ORDER BY event_start_time, transaction_id, creative_id)),
sessions AS (SELECT *, sum(CASE WHEN opens THEN 1 ELSE 0 END) OVER (
               PARTITION BY household_id ORDER BY event_start_time, transaction_id, creative_id ROWS UNBOUNDED PRECEDING) AS session FROM cuts),
counts AS (SELECT creative_id, household_id, session, count(*) AS n FROM sessions WHERE creative_id IS NOT NULL GROUP BY 1, 2, 3)
SELECT creative_id, CAST(sum(n) AS BIGINT) AS views, count(*) AS sessions, CAST(sum(n) - count(*) AS BIGINT) AS repeat_views, max(n) AS max_views
FROM counts GROUP BY 1
