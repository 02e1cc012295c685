-- Reference SQL (DuckDB) for impression_stream_dedup: earliest delivered row of each transaction.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY delivered_at, ad_unit_id NULLS FIRST,
    event_start_time NULLS FIRST, event_end_time NULLS FIRST, ip_address NULLS FIRST, device_id NULLS FIRST,
    platform_group NULLS FIRST, campaign_id NULLS FIRST, placement_id NULLS FIRST, creative_id NULLS FIRST,
    creative_duration NULLS FIRST, revenue NULLS FIRST, net_value NULLS FIRST, visitor_city NULLS FIRST,
    visitor_state_province NULLS FIRST, visitor_postal_code NULLS FIRST, visitor_country NULLS FIRST,
    site_id NULLS FIRST, raw_user_agent NULLS FIRST, matched_targeting_items NULLS FIRST, event_date NULLS FIRST) AS rn
  FROM ad_impressions WHERE transaction_id IS NOT NULL
) WHERE rn = 1
