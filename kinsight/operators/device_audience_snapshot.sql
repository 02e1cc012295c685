-- Reference SQL (DuckDB) for device_audience_snapshot: feed rows with an audience name.
SELECT device_id, audience_name FROM device_audience_feed WHERE audience_name IS NOT NULL
