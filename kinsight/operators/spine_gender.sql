-- Reference SQL (DuckDB) for spine_gender: decoded columns of the representative's profile.
WITH rep AS (SELECT hh_id AS household_id, min(person_id) AS person_id FROM id_links GROUP BY hh_id),
rp AS (SELECT rep.household_id, rep.person_id AS rep_person, p.* FROM rep LEFT JOIN consumer_profiles p ON p.person_id = rep.person_id)
SELECT household_id,
  CASE WHEN sex_male = 'Y' AND coalesce(sex_female, '') <> 'Y' THEN 'M' WHEN sex_female = 'Y' AND coalesce(sex_male, '') <> 'Y' THEN 'F' WHEN p2_gender IN ('M', 'F') THEN p2_gender END AS gender
FROM rp
