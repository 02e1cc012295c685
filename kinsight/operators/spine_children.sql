-- Reference SQL (DuckDB) for spine_children: decoded columns of the representative's profile.
WITH rep AS (SELECT hh_id AS household_id, min(person_id) AS person_id FROM id_links GROUP BY hh_id),
rp AS (SELECT rep.household_id, rep.person_id AS rep_person, p.* FROM rep LEFT JOIN consumer_profiles p ON p.person_id = rep.person_id)
SELECT household_id,
  concat_ws(',', CASE WHEN kid_0_3 = 'A' THEN '0-3' END, CASE WHEN kid_4_6 = 'A' THEN '4-6' END, CASE WHEN kid_tween = 'A' THEN 'Tween' END, CASE WHEN kid_teen = 'A' THEN 'Teen' END) AS child_age_group,
  CASE WHEN kid_two_plus = 'A' THEN '2+' WHEN kid_one = 'A' THEN '1' END AS number_of_children,
  CASE WHEN 'A' IN (kid_0_3, kid_4_6, kid_tween, kid_teen, kid_one, kid_two_plus) THEN 1 ELSE 0 END AS presence_of_children
FROM rp
