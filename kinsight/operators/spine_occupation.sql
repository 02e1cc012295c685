-- Reference SQL (DuckDB) for spine_occupation: decoded columns of the representative's profile.
WITH rep AS (SELECT hh_id AS household_id, min(person_id) AS person_id FROM id_links GROUP BY hh_id),
rp AS (SELECT rep.household_id, rep.person_id AS rep_person, p.* FROM rep LEFT JOIN consumer_profiles p ON p.person_id = rep.person_id)
SELECT household_id,
  CASE WHEN coalesce(occupation_1, occupation_2) IN ('A','B','C','D','E','F','G','H','I') THEN coalesce(occupation_1, occupation_2) END AS occupation_code,
  CASE WHEN job_title IN ('A','B','C','D','E','F','G','H') THEN job_title END AS job_title_code
FROM rp
