-- Reference SQL (DuckDB) for spine_finance_lists: decoded columns of the representative's profile.
WITH rep AS (SELECT hh_id AS household_id, min(person_id) AS person_id FROM id_links GROUP BY hh_id),
rp AS (SELECT rep.household_id, rep.person_id AS rep_person, p.* FROM rep LEFT JOIN consumer_profiles p ON p.person_id = rep.person_id)
SELECT household_id,
  concat_ws(',', CASE WHEN card_premium = 'A' THEN 'premium' END, CASE WHEN card_store = 'A' THEN 'store' END, CASE WHEN card_travel = 'A' THEN 'travel' END) AS credit_cards,
  concat_ws(',', CASE WHEN inv_stocks = 'A' THEN 'stocks' END, CASE WHEN inv_real_estate = 'A' THEN 'real_estate' END, CASE WHEN inv_retirement = 'A' THEN 'retirement' END) AS investments
FROM rp
