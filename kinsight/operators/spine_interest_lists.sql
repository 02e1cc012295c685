-- Reference SQL (DuckDB) for spine_interest_lists: decoded columns of the representative's profile.
WITH rep AS (SELECT hh_id AS household_id, min(person_id) AS person_id FROM id_links GROUP BY hh_id),
rp AS (SELECT rep.household_id, rep.person_id AS rep_person, p.* FROM rep LEFT JOIN consumer_profiles p ON p.person_id = rep.person_id)
SELECT household_id,
  concat_ws(',', CASE WHEN int_crafts = 'A' THEN 'crafts' END, CASE WHEN int_audiobooks = 'A' THEN 'audiobooks' END, CASE WHEN int_reading = 'A' THEN 'reading' END, CASE WHEN int_gardening = 'A' THEN 'gardening' END, CASE WHEN int_cooking = 'A' THEN 'cooking' END, CASE WHEN int_fitness = 'A' THEN 'fitness' END, CASE WHEN int_photography = 'A' THEN 'photography' END, CASE WHEN int_boating = 'A' THEN 'boating' END) AS interests_general,
  concat_ws(',', CASE WHEN int_reading = 'A' THEN 'reading' END, CASE WHEN int_audiobooks = 'A' THEN 'audiobooks' END) AS interests_reading,
  concat_ws(',', CASE WHEN spt_golf = 'A' THEN 'golf' END, CASE WHEN spt_running = 'A' THEN 'running' END, CASE WHEN spt_fishing = 'A' THEN 'fishing' END, CASE WHEN spt_skiing = 'A' THEN 'skiing' END) AS interests_sports,
  concat_ws(',', CASE WHEN trv_cruise = 'A' THEN 'cruise' END, CASE WHEN trv_international = 'A' THEN 'international' END, CASE WHEN trv_domestic = 'A' THEN 'domestic' END, CASE WHEN trv_rv = 'A' THEN 'rv' END) AS interests_travel
FROM rp
