-- Reference SQL (DuckDB) for spine_education_marital: decoded columns of the representative's profile.
WITH rep AS (SELECT hh_id AS household_id, min(person_id) AS person_id FROM id_links GROUP BY hh_id),
rp AS (SELECT rep.household_id, rep.person_id AS rep_person, p.* FROM rep LEFT JOIN consumer_profiles p ON p.person_id = rep.person_id)
SELECT household_id,
  CASE WHEN edu_graduate = 'Y' THEN 'Graduate' WHEN edu_bachelor = 'Y' THEN 'College' WHEN edu_some_college = 'Y' THEN 'Some College' WHEN edu_high_school = 'Y' THEN 'High School' WHEN edu_less_hs = 'Y' THEN 'High School' END AS education,
  CASE WHEN is_married = 'Y' THEN 'Married' WHEN is_single = 'Y' THEN 'Single' END AS marital_status
FROM rp
