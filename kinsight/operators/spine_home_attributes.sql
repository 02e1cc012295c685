-- Reference SQL (DuckDB) for spine_home_attributes: decoded columns of the representative's profile.
WITH rep AS (SELECT hh_id AS household_id, min(person_id) AS person_id FROM id_links GROUP BY hh_id),
rp AS (SELECT rep.household_id, rep.person_id AS rep_person, p.* FROM rep LEFT JOIN consumer_profiles p ON p.person_id = rep.person_id)
SELECT household_id,
  state_code AS state,
  owner_renter AS home_ownership_code,
  CASE owner_renter WHEN 'A' THEN 'Homeowner' WHEN 'B' THEN 'Renter' END AS home_ownership,
  home_value_range AS home_value_range,
  fin_health AS financial_health,
  CAST(NULL AS VARCHAR) AS postcode,
  CAST(NULL AS VARCHAR) AS county,
  CAST(NULL AS VARCHAR) AS household_size,
  current_date AS snapshot_date
FROM rp
