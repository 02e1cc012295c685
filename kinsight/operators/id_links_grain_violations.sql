-- Reference SQL (DuckDB) for id_links_grain_violations: repeated rows of the identity map.
SELECT hh_id, person_id, identity, id_type, CAST(count(*) AS BIGINT) AS row_count
FROM id_links GROUP BY ALL HAVING count(*) > 1
