-- Reference SQL (DuckDB) for spine_age: decoded columns of the representative's profile.
WITH rep AS (SELECT hh_id AS household_id, min(person_id) AS person_id FROM id_links GROUP BY hh_id),
rp AS (SELECT rep.household_id, rep.person_id AS rep_person, p.* FROM rep LEFT JOIN consumer_profiles p ON p.person_id = rep.person_id)
SELECT household_id,
  CAST(CASE WHEN age_95_99 = 'Y' THEN 97 WHEN age_90_94 = 'Y' THEN 92 WHEN age_85_89 = 'Y' THEN 87 WHEN age_80_84 = 'Y' THEN 82 WHEN age_75_79 = 'Y' THEN 77 WHEN age_70_74 = 'Y' THEN 72 WHEN age_65_69 = 'Y' THEN 67 WHEN age_55_59 = 'Y' THEN 57 WHEN age_50_54 = 'Y' THEN 52 WHEN age_45_49 = 'Y' THEN 47 WHEN age_40_44 = 'Y' THEN 42 WHEN age_35_39 = 'Y' THEN 37 WHEN age_30_34 = 'Y' THEN 32 WHEN age_25_29 = 'Y' THEN 27 WHEN age_21_24 = 'Y' THEN 23 WHEN age_19_24 = 'Y' THEN 22 WHEN age_18_20 = 'Y' THEN 19 WHEN age_55_64 = 'Y' THEN 60 WHEN age_45_54 = 'Y' THEN 50 WHEN age_35_44 = 'Y' THEN 40 WHEN age_25_34 = 'Y' THEN 30 WHEN age_18_24 = 'Y' THEN 21 WHEN age_65_plus = 'Y' THEN 75 WHEN age_75_plus = 'Y' THEN 80 WHEN age_35_54 = 'Y' THEN 45 WHEN age_25_49 = 'Y' THEN 37 WHEN age_18_49 = 'Y' THEN 34 WHEN age_18_39 = 'Y' THEN 29 WHEN age_18_34 = 'Y' THEN 26 END AS INTEGER) AS age,
  CAST(CASE WHEN age_95_99 = 'Y' THEN 7 WHEN age_90_94 = 'Y' THEN 7 WHEN age_85_89 = 'Y' THEN 7 WHEN age_80_84 = 'Y' THEN 7 WHEN age_75_79 = 'Y' THEN 7 WHEN age_70_74 = 'Y' THEN 6 WHEN age_65_69 = 'Y' THEN 6 WHEN age_55_59 = 'Y' THEN 5 WHEN age_50_54 = 'Y' THEN 4 WHEN age_45_49 = 'Y' THEN 4 WHEN age_40_44 = 'Y' THEN 3 WHEN age_35_39 = 'Y' THEN 3 WHEN age_30_34 = 'Y' THEN 2 WHEN age_25_29 = 'Y' THEN 2 WHEN age_21_24 = 'Y' THEN 1 WHEN age_19_24 = 'Y' THEN 1 WHEN age_18_20 = 'Y' THEN 1 WHEN age_55_64 = 'Y' THEN 5 WHEN age_45_54 = 'Y' THEN 4 WHEN age_35_44 = 'Y' THEN 3 WHEN age_25_34 = 'Y' THEN 2 WHEN age_18_24 = 'Y' THEN 1 WHEN age_65_plus = 'Y' THEN 7 WHEN age_75_plus = 'Y' THEN 7 WHEN age_35_54 = 'Y' THEN 4 WHEN age_25_49 = 'Y' THEN 3 WHEN age_18_49 = 'Y' THEN 3 WHEN age_18_39 = 'Y' THEN 2 WHEN age_18_34 = 'Y' THEN 2 END AS INTEGER) AS age_bucket
FROM rp
