-- Reference SQL (DuckDB) for spine_income: decoded columns of the representative's profile.
WITH rep AS (SELECT hh_id AS household_id, min(person_id) AS person_id FROM id_links GROUP BY hh_id),
rp AS (SELECT rep.household_id, rep.person_id AS rep_person, p.* FROM rep LEFT JOIN consumer_profiles p ON p.person_id = rep.person_id)
SELECT household_id,
  income_code AS income_range,
  CAST(CASE income_code WHEN 'A' THEN 13000 WHEN 'B' THEN 30000 WHEN 'C' THEN 42500 WHEN 'D' THEN 62500 WHEN 'E' THEN 87500 WHEN 'F' THEN 125000 WHEN 'G' THEN 175000 END AS INTEGER) AS income,
  CAST(CASE income_code WHEN 'A' THEN 1 WHEN 'B' THEN 2 WHEN 'C' THEN 3 WHEN 'D' THEN 4 WHEN 'E' THEN 5 WHEN 'F' THEN 6 WHEN 'G' THEN 7 END AS INTEGER) AS income_bucket
FROM rp
