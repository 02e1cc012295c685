-- Reference SQL (DuckDB) for top_shared_ips: the twenty busiest linked IP addresses.
WITH bridge AS (SELECT DISTINCT identity, id_type, hh_id AS household_id, hh_id FROM id_links WHERE id_type IN ('ip', 'ctv', 'idfa', 'aaid')),
l AS (SELECT identity AS ip_address, count(DISTINCT household_id) AS linked_households FROM bridge WHERE id_type = 'ip' AND identity IS NOT NULL GROUP BY 1),
c AS (SELECT ip_address, count(*) AS impressions FROM ad_impressions WHERE ip_address IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY impressions DESC, ip_address) AS INTEGER) AS rank, ip_address,
       CAST(impressions AS BIGINT) AS impressions, CAST(linked_households AS BIGINT) AS linked_households
FROM c JOIN l USING (ip_address) ORDER BY impressions DESC, ip_address LIMIT 20
