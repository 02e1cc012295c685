-- Reference SQL (DuckDB) for household_representative: smallest person id per household.
SELECT hh_id AS household_id, min(person_id) AS person_id FROM id_links GROUP BY hh_id
