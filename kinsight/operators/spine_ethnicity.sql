-- Reference SQL (DuckDB) for spine_ethnicity: decoded columns of the representative's profile.
WITH rep AS (SELECT hh_id AS household_id, min(person_id) AS person_id FROM id_links GROUP BY hh_id),
rp AS (SELECT rep.household_id, rep.person_id AS rep_person, p.* FROM rep LEFT JOIN consumer_profiles p ON p.person_id = rep.person_id)
SELECT household_id,
  CASE WHEN coalesce(ethnic_1, ethnic_2) IN ('A','B','C','D','E','F','G','H','I','J','K','L','M','N','O') THEN coalesce(ethnic_1, ethnic_2) END AS ethnicity_code
FROM rp
