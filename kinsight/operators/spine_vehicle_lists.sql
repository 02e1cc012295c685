-- Reference SQL (DuckDB) for spine_vehicle_lists: decoded columns of the representative's profile.
WITH rep AS (SELECT hh_id AS household_id, min(person_id) AS person_id FROM id_links GROUP BY hh_id),
rp AS (SELECT rep.household_id, rep.person_id AS rep_person, p.* FROM rep LEFT JOIN consumer_profiles p ON p.person_id = rep.person_id)
SELECT household_id,
  concat_ws(',', CASE WHEN veh_suv = 'Y' THEN 'suv' END, CASE WHEN veh_pickup = 'Y' THEN 'pickup' END, CASE WHEN veh_sedan = 'Y' THEN 'sedan' END, CASE WHEN veh_luxury = 'Y' THEN 'luxury' END) AS vehicle_styles,
  concat_ws(',', CASE WHEN veh_hybrid = 'Y' THEN 'hybrid' END, CASE WHEN veh_electric = 'Y' THEN 'electric' END) AS vehicle_fuels
FROM rp
