-- Reference SQL (DuckDB) for audience_profile: weighted state and gender mix of the Automotive audience.
WITH rep AS (SELECT hh_id AS household_id, min(person_id) AS person_id FROM id_links GROUP BY hh_id),
rp AS (SELECT rep.household_id, rep.person_id AS rep_person, p.* FROM rep LEFT JOIN consumer_profiles p ON p.person_id = rep.person_id),
spine AS (SELECT household_id, household_id AS hh_id, rep_person AS person_id, current_date AS snapshot_date,
  CASE WHEN sex_male = 'Y' AND coalesce(sex_female, '') <> 'Y' THEN 'M' WHEN sex_female = 'Y' AND coalesce(sex_male, '') <> 'Y' THEN 'F' WHEN p2_gender IN ('M', 'F') THEN p2_gender END AS gender,
  CAST(CASE WHEN age_95_99 = 'Y' THEN 97 WHEN age_90_94 = 'Y' THEN 92 WHEN age_85_89 = 'Y' THEN 87 WHEN age_80_84 = 'Y' THEN 82 WHEN age_75_79 = 'Y' THEN 77 WHEN age_70_74 = 'Y' THEN 72 WHEN age_65_69 = 'Y' THEN 67 WHEN age_55_59 = 'Y' THEN 57 WHEN age_50_54 = 'Y' THEN 52 WHEN age_45_49 = 'Y' THEN 47 WHEN age_40_44 = 'Y' THEN 42 WHEN age_35_39 = 'Y' THEN 37 WHEN age_30_34 = 'Y' THEN 32 WHEN age_25_29 = 'Y' THEN 27 WHEN age_21_24 = 'Y' THEN 23 WHEN age_19_24 = 'Y' THEN 22 WHEN age_18_20 = 'Y' THEN 19 WHEN age_55_64 = 'Y' THEN 60 WHEN age_45_54 = 'Y' THEN 50 WHEN age_35_44 = 'Y' THEN 40 WHEN age_25_34 = 'Y' THEN 30 WHEN age_18_24 = 'Y' THEN 21 WHEN age_65_plus = 'Y' THEN 75 WHEN age_75_plus = 'Y' THEN 80 WHEN age_35_54 = 'Y' THEN 45 WHEN age_25_49 = 'Y' THEN 37 WHEN age_18_49 = 'Y' THEN 34 WHEN age_18_39 = 'Y' THEN 29 WHEN age_18_34 = 'Y' THEN 26 END AS INTEGER) AS age,
  CAST(CASE WHEN age_95_99 = 'Y' THEN 7 WHEN age_90_94 = 'Y' THEN 7 WHEN age_85_89 = 'Y' THEN 7 WHEN age_80_84 = 'Y' THEN 7 WHEN age_75_79 = 'Y' THEN 7 WHEN age_70_74 = 'Y' THEN 6 WHEN age_65_69 = 'Y' THEN 6 WHEN age_55_59 = 'Y' THEN 5 WHEN age_50_54 = 'Y' THEN 4 WHEN age_45_49 = 'Y' THEN 4 WHEN age_40_44 = 'Y' THEN 3 WHEN age_35_39 = 'Y' THEN 3 WHEN age_30_34 = 'Y' THEN 2 WHEN age_25_29 = 'Y' THEN 2 WHEN age_21_24 = 'Y' THEN 1 WHEN age_19_24 = 'Y' THEN 1 WHEN age_18_20 = 'Y' THEN 1 WHEN age_55_64 = 'Y' THEN 5 WHEN age_45_54 = 'Y' THEN 4 WHEN age_35_44 = 'Y' THEN 3 WHEN age_25_34 = 'Y' THEN 2 WHEN age_18_24 = 'Y' THEN 1 WHEN age_65_plus = 'Y' THEN 7 WHEN age_75_plus = 'Y' THEN 7 WHEN age_35_54 = 'Y' THEN 4 WHEN age_25_49 = 'Y' THEN 3 WHEN age_18_49 = 'Y' THEN 3 WHEN age_18_39 = 'Y' THEN 2 WHEN age_18_34 = 'Y' THEN 2 END AS INTEGER) AS age_bucket,
  CASE WHEN coalesce(ethnic_1, ethnic_2) IN ('A','B','C','D','E','F','G','H','I','J','K','L','M','N','O') THEN coalesce(ethnic_1, ethnic_2) END AS ethnicity_code,
  CASE WHEN edu_graduate = 'Y' THEN 'Graduate' WHEN edu_bachelor = 'Y' THEN 'College' WHEN edu_some_college = 'Y' THEN 'Some College' WHEN edu_high_school = 'Y' THEN 'High School' WHEN edu_less_hs = 'Y' THEN 'High School' END AS education,
  CASE WHEN is_married = 'Y' THEN 'Married' WHEN is_single = 'Y' THEN 'Single' END AS marital_status,
  state_code AS state,
  CAST(NULL AS VARCHAR) AS postcode,
  CAST(NULL AS VARCHAR) AS county,
  CASE WHEN coalesce(occupation_1, occupation_2) IN ('A','B','C','D','E','F','G','H','I') THEN coalesce(occupation_1, occupation_2) END AS occupation_code,
  CASE WHEN job_title IN ('A','B','C','D','E','F','G','H') THEN job_title END AS job_title_code,
  owner_renter AS home_ownership_code,
  CASE owner_renter WHEN 'A' THEN 'Homeowner' WHEN 'B' THEN 'Renter' END AS home_ownership,
  income_code AS income_range,
  CAST(CASE income_code WHEN 'A' THEN 13000 WHEN 'B' THEN 30000 WHEN 'C' THEN 42500 WHEN 'D' THEN 62500 WHEN 'E' THEN 87500 WHEN 'F' THEN 125000 WHEN 'G' THEN 175000 END AS INTEGER) AS income,
  CAST(CASE income_code WHEN 'A' THEN 1 WHEN 'B' THEN 2 WHEN 'C' THEN 3 WHEN 'D' THEN 4 WHEN 'E' THEN 5 WHEN 'F' THEN 6 WHEN 'G' THEN 7 END AS INTEGER) AS income_bucket,
  net_worth_code AS net_worth_range,
  CAST(CASE net_worth_code WHEN 'A' THEN 7500000 WHEN 'B' THEN 3750000 WHEN 'C' THEN 1750000 WHEN 'D' THEN 875000 WHEN 'E' THEN 625000 WHEN 'F' THEN 375000 WHEN 'G' THEN 175000 WHEN 'H' THEN 87500 WHEN 'I' THEN 62500 WHEN 'J' THEN 37500 WHEN 'K' THEN 12500 END AS INTEGER) AS net_worth,
  CASE WHEN net_worth_code IN ('A','B','C','D','E') THEN 'I' WHEN net_worth_code = 'F' THEN 'H' WHEN net_worth_code = 'G' THEN 'G' WHEN net_worth_code IN ('H','I') THEN 'F' WHEN net_worth_code = 'J' THEN 'E' WHEN net_worth_code = 'K' THEN 'D' END AS net_worth_bucket,
  home_value_range AS home_value_range,
  CAST(NULL AS VARCHAR) AS household_size,
  concat_ws(',', CASE WHEN kid_0_3 = 'A' THEN '0-3' END, CASE WHEN kid_4_6 = 'A' THEN '4-6' END, CASE WHEN kid_tween = 'A' THEN 'Tween' END, CASE WHEN kid_teen = 'A' THEN 'Teen' END) AS child_age_group,
  CASE WHEN kid_two_plus = 'A' THEN '2+' WHEN kid_one = 'A' THEN '1' END AS number_of_children,
  CASE WHEN 'A' IN (kid_0_3, kid_4_6, kid_tween, kid_teen, kid_one, kid_two_plus) THEN 1 ELSE 0 END AS presence_of_children,
  concat_ws(',', CASE WHEN int_crafts = 'A' THEN 'crafts' END, CASE WHEN int_audiobooks = 'A' THEN 'audiobooks' END, CASE WHEN int_reading = 'A' THEN 'reading' END, CASE WHEN int_gardening = 'A' THEN 'gardening' END, CASE WHEN int_cooking = 'A' THEN 'cooking' END, CASE WHEN int_fitness = 'A' THEN 'fitness' END, CASE WHEN int_photography = 'A' THEN 'photography' END, CASE WHEN int_boating = 'A' THEN 'boating' END) AS interests_general,
  concat_ws(',', CASE WHEN int_reading = 'A' THEN 'reading' END, CASE WHEN int_audiobooks = 'A' THEN 'audiobooks' END) AS interests_reading,
  concat_ws(',', CASE WHEN spt_golf = 'A' THEN 'golf' END, CASE WHEN spt_running = 'A' THEN 'running' END, CASE WHEN spt_fishing = 'A' THEN 'fishing' END, CASE WHEN spt_skiing = 'A' THEN 'skiing' END) AS interests_sports,
  concat_ws(',', CASE WHEN trv_cruise = 'A' THEN 'cruise' END, CASE WHEN trv_international = 'A' THEN 'international' END, CASE WHEN trv_domestic = 'A' THEN 'domestic' END, CASE WHEN trv_rv = 'A' THEN 'rv' END) AS interests_travel,
  concat_ws(',', CASE WHEN veh_suv = 'Y' THEN 'suv' END, CASE WHEN veh_pickup = 'Y' THEN 'pickup' END, CASE WHEN veh_sedan = 'Y' THEN 'sedan' END, CASE WHEN veh_luxury = 'Y' THEN 'luxury' END) AS vehicle_styles,
  concat_ws(',', CASE WHEN veh_hybrid = 'Y' THEN 'hybrid' END, CASE WHEN veh_electric = 'Y' THEN 'electric' END) AS vehicle_fuels,
  fin_health AS financial_health,
  concat_ws(',', CASE WHEN card_premium = 'A' THEN 'premium' END, CASE WHEN card_store = 'A' THEN 'store' END, CASE WHEN card_travel = 'A' THEN 'travel' END) AS credit_cards,
  concat_ws(',', CASE WHEN inv_stocks = 'A' THEN 'stocks' END, CASE WHEN inv_real_estate = 'A' THEN 'real_estate' END, CASE WHEN inv_retirement = 'A' THEN 'retirement' END) AS investments
FROM rp),
bridge AS (SELECT DISTINCT identity, id_type, hh_id AS household_id, hh_id FROM id_links WHERE id_type IN ('ip', 'ctv', 'idfa', 'aaid')),
nodes AS (
  SELECT 'segment' AS record_type, CAST(segment AS VARCHAR) AS segment, segment_name, segment_description,
         string_split(segment_name, ' > ') AS lv
  FROM segment_taxonomy WHERE segment_name IS NOT NULL
),
nodes2 AS (SELECT *, lv[1] AS category, CAST(len(lv) AS INTEGER) AS depth, lv[1] AS l1, lv[2] AS l2, lv[3] AS l3, lv[4] AS l4, lv[5] AS l5 FROM nodes),
edges AS (
  SELECT p.segment AS parent_segment, c.segment AS child_segment, p.category
  FROM nodes2 p JOIN nodes2 c
  ON c.depth = p.depth + 1 AND starts_with(c.segment_name, p.segment_name || ' > ')
   AND position(' > ' IN substr(c.segment_name, length(p.segment_name) + 4)) = 0
),
taxm AS (
  SELECT DISTINCT b.household_id, CAST(m.segment AS VARCHAR) AS segment_id, m.id_type, 'taxonomy' AS segment_source
  FROM segment_members m JOIN bridge b ON b.identity = m.identity AND b.id_type = m.id_type
  WHERE starts_with(m.active_status, 'true') AND CAST(m.segment AS VARCHAR) IN (SELECT segment FROM nodes2)
),
ipm AS (SELECT DISTINCT b.household_id, t.segment_id, 'ip' AS segment_source FROM tv_segments t JOIN bridge b ON b.id_type = 'ip' AND b.identity = t.ip_address),
snap AS (SELECT device_id, audience_name FROM device_audience_feed WHERE audience_name IS NOT NULL),
devm AS (SELECT DISTINCT b.household_id, s.audience_name AS segment_id, 'device' AS segment_source FROM snap s JOIN bridge b ON b.identity = s.device_id),
perm AS (SELECT DISTINCT r.household_id, p.persona_code AS segment_id, 'persona' AS segment_source
         FROM rep r JOIN consumer_profiles p ON p.person_id = r.person_id WHERE p.persona_code IN (SELECT persona_code FROM persona_codes)),
fact AS (
  SELECT DISTINCT household_id, segment_id, segment_source FROM taxm
  UNION ALL SELECT * FROM ipm UNION ALL SELECT * FROM devm UNION ALL SELECT * FROM perm
),
dict AS (
  SELECT segment AS segment_id, concat_ws(', ', l1, l2, l3, l4, l5) AS segment_name, l1 AS segment_l1, l2 AS segment_l2,
         l3 AS segment_l3, l4 AS segment_l4, l5 AS segment_l5, segment_description, 'taxonomy' AS segment_source FROM nodes2
  UNION ALL SELECT DISTINCT segment_id, regexp_replace(regexp_replace(replace(replace(lower(segment_name), ' ', '-'), '&', 'and'), '\s*/\s*', '/', 'g'), '\s*-\s*', '-', 'g'), NULL, NULL, NULL, NULL, NULL, NULL, 'ip' FROM tv_segments
  UNION ALL SELECT DISTINCT audience_name, regexp_replace(regexp_replace(replace(replace(lower(audience_name), ' ', '-'), '&', 'and'), '\s*/\s*', '/', 'g'), '\s*-\s*', '-', 'g'), NULL, NULL, NULL, NULL, NULL, NULL, 'device' FROM snap
  UNION ALL SELECT persona_code, persona_name, NULL, NULL, NULL, NULL, NULL, persona_name, 'persona' FROM persona_codes
),
aud AS (SELECT DISTINCT household_id FROM fact WHERE segment_source = 'taxonomy'
        AND segment_id IN (SELECT segment_id FROM dict WHERE segment_source = 'taxonomy' AND segment_l1 = 'Automotive')),
mart AS (SELECT coalesce(nullif(state, ''), 'Unknown') AS state, coalesce(gender, 'UNDETERMINED') AS gender, 1.0 AS weight
         FROM spine WHERE household_id IN (SELECT household_id FROM aud)),
g AS (SELECT state, gender, CAST(sum(weight) AS DOUBLE) AS weight_sum FROM mart GROUP BY 1, 2)
SELECT state, gender, weight_sum, weight_sum / sum(weight_sum) OVER () AS share FROM g
