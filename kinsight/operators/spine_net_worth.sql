-- Reference SQL (DuckDB) for spine_net_worth: decoded columns of the representative's profile.
WITH rep AS (SELECT hh_id AS household_id, min(person_id) AS person_id FROM id_links GROUP BY hh_id),
rp AS (SELECT rep.household_id, rep.person_id AS rep_person, p.* FROM rep LEFT JOIN consumer_profiles p ON p.person_id = rep.person_id)
SELECT household_id,
  net_worth_code AS net_worth_range,
  CAST(CASE net_worth_code WHEN 'A' THEN 7500000 WHEN 'B' THEN 3750000 WHEN 'C' THEN 1750000 WHEN 'D' THEN 875000 WHEN 'E' THEN 625000 WHEN 'F' THEN 375000 WHEN 'G' THEN 175000 WHEN 'H' THEN 87500 WHEN 'I' THEN 62500 WHEN 'J' THEN 37500 WHEN 'K' THEN 12500 END AS INTEGER) AS net_worth,
  CASE WHEN net_worth_code IN ('A','B','C','D','E') THEN 'I' WHEN net_worth_code = 'F' THEN 'H' WHEN net_worth_code = 'G' THEN 'G' WHEN net_worth_code IN ('H','I') THEN 'F' WHEN net_worth_code = 'J' THEN 'E' WHEN net_worth_code = 'K' THEN 'D' END AS net_worth_bucket
FROM rp
