-- Reference SQL (DuckDB) for campaign_demographic_index: households by attribute value, reached, converted and in all.
WITH bridge AS (SELECT DISTINCT identity, id_type, hh_id AS household_id, hh_id FROM id_links WHERE id_type IN ('ip', 'ctv', 'idfa', 'aaid')),
rep AS (SELECT hh_id AS household_id, min(person_id) AS person_id FROM id_links GROUP BY hh_id),
st AS (SELECT DISTINCT rep.household_id, p.state_code AS state FROM rep LEFT JOIN consumer_profiles p ON p.person_id = rep.person_id),
imp AS (SELECT * FROM ad_impressions WHERE transaction_id IS NOT NULL),
cand AS (
  SELECT i.transaction_id, i.campaign_id, i.event_date, i.ip_address, i.device_id, upper(i.visitor_state_province) AS ust,
         i.delivered_at, 0 AS tier, b.household_id, CASE WHEN upper(i.visitor_state_province) = s.state THEN 0 ELSE 1 END AS miss
  FROM imp i JOIN bridge b ON b.id_type = 'ip' AND b.identity = i.ip_address JOIN st s ON s.household_id = b.household_id
  UNION ALL
  SELECT i.transaction_id, i.campaign_id, i.event_date, i.ip_address, i.device_id, upper(i.visitor_state_province),
         i.delivered_at, 1, b.household_id, CASE WHEN upper(i.visitor_state_province) = s.state THEN 0 ELSE 1 END
  FROM imp i JOIN bridge b ON b.id_type <> 'ip' AND b.identity = i.device_id JOIN st s ON s.household_id = b.household_id
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY tier, miss, household_id,
      campaign_id NULLS FIRST, event_date NULLS FIRST, ip_address NULLS FIRST, device_id NULLS FIRST, ust NULLS FIRST,
      delivered_at, event_date) AS rn
  FROM cand
),
res AS (SELECT transaction_id, household_id, event_date FROM ranked WHERE rn = 1),
c AS (SELECT * FROM conversion_events),
p1 AS (SELECT b.household_id, c.campaign_id, c.partner_campaign_id, 1 AS match_priority
       FROM c JOIN bridge b ON b.id_type <> 'ip' AND b.identity = c.maid),
p2 AS (SELECT b.household_id, c.campaign_id, c.partner_campaign_id, 2 AS match_priority
       FROM c JOIN bridge b ON b.id_type = 'ip' AND b.identity = c.ip
       WHERE NOT EXISTS (SELECT 1 FROM bridge d WHERE d.id_type <> 'ip' AND d.identity = c.maid)),
allc AS (SELECT * FROM p1 UNION ALL SELECT * FROM p2),
conv AS (
  SELECT household_id, campaign_id, partner_campaign_id, CAST(match_priority AS INTEGER) AS match_priority FROM (
    SELECT *, row_number() OVER (PARTITION BY household_id, campaign_id ORDER BY match_priority, partner_campaign_id NULLS FIRST) AS rn
    FROM allc) WHERE rn = 1
),
reach AS (SELECT DISTINCT i.campaign_id, r.household_id FROM imp i JOIN res r USING (transaction_id) WHERE i.campaign_id IS NOT NULL),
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
mart AS (SELECT household_id AS individual_id, household_id, snapshot_date, CAST(1.0 AS DOUBLE) AS weight,
  coalesce(gender, 'UNDETERMINED') AS gender, coalesce(ethnicity_code, 'Unknown') AS ethnicity,
  coalesce(education, 'Unknown') AS education, coalesce(marital_status, 'Unknown') AS marital_status,
  coalesce(nullif(state, ''), 'Unknown') AS state, CAST(NULL AS VARCHAR) AS zip_code,
  age, age_bucket, income, income_bucket,
  CAST(CASE home_ownership WHEN 'Homeowner' THEN 1 WHEN 'Renter' THEN 0 END AS INTEGER) AS homeowner,
  occupation_code, vehicle_styles, CAST(NULL AS VARCHAR) AS maids, CAST(NULL AS VARCHAR) AS ips,
  CAST(NULL AS VARCHAR) AS emails, CAST(NULL AS VARCHAR) AS phones
FROM spine),
vals AS (
  SELECT household_id, 'gender' AS attribute, CAST(gender AS VARCHAR) AS value FROM mart
  UNION
  SELECT household_id, 'ethnicity' AS attribute, CAST(ethnicity AS VARCHAR) AS value FROM mart
  UNION
  SELECT household_id, 'education' AS attribute, CAST(education AS VARCHAR) AS value FROM mart
  UNION
  SELECT household_id, 'marital_status' AS attribute, CAST(marital_status AS VARCHAR) AS value FROM mart
  UNION
  SELECT household_id, 'state' AS attribute, CAST(state AS VARCHAR) AS value FROM mart
  UNION
  SELECT household_id, 'age_bucket' AS attribute, CAST(age_bucket AS VARCHAR) AS value FROM mart
  UNION
  SELECT household_id, 'income_bucket' AS attribute, CAST(income_bucket AS VARCHAR) AS value FROM mart
  UNION
  SELECT household_id, 'homeowner' AS attribute, CAST(homeowner AS VARCHAR) AS value FROM mart
),
everyone AS (SELECT attribute, value, count(*) AS n FROM vals GROUP BY 1, 2),
found AS (SELECT r.campaign_id, v.attribute, v.value, count(*) AS reached, count(c.household_id) AS converted
          FROM reach r JOIN vals v USING (household_id) LEFT JOIN conv c ON c.household_id = r.household_id AND c.campaign_id = r.campaign_id
          GROUP BY 1, 2, 3)
SELECT f.campaign_id, f.attribute, f.value, f.reached AS reached_households, f.converted AS converted_households, e.n AS all_households,
  100.0 * f.reached / (SELECT count(*) FROM reach r WHERE r.campaign_id = f.campaign_id)
    / (e.n / (SELECT count(DISTINCT household_id) FROM mart)) AS reach_index
FROM found f JOIN everyone e ON e.attribute = f.attribute AND e.value IS NOT DISTINCT FROM f.value
