-- Reference SQL (DuckDB) for device_snapshot_quality_checks: declared tests of the device snapshot.
WITH snap AS (SELECT device_id, audience_name FROM device_audience_feed WHERE audience_name IS NOT NULL)
SELECT 'device_audience_snapshot' AS table_name, 'grain' AS check_name, 'error' AS severity, false AS expensive,
  (SELECT count(*) FROM (SELECT 1 FROM snap GROUP BY device_id, audience_name HAVING count(*) > 1)) AS failures
UNION ALL SELECT 'device_audience_snapshot', 'not_null_device_id', 'error', false, (SELECT count(*) FROM snap WHERE device_id IS NULL)
UNION ALL SELECT 'device_audience_snapshot', 'not_null_audience_name', 'error', false, (SELECT count(*) FROM snap WHERE audience_name IS NULL)
