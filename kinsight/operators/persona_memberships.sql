-- Reference SQL (DuckDB) for persona_memberships: representative persona codes known to the lookup.
WITH rep AS (SELECT hh_id AS household_id, min(person_id) AS person_id FROM id_links GROUP BY hh_id)
SELECT DISTINCT r.household_id, p.persona_code AS segment_id, 'persona' AS segment_source
FROM rep r JOIN consumer_profiles p ON p.person_id = r.person_id WHERE p.persona_code IN (SELECT persona_code FROM persona_codes)
