-- Reference SQL (DuckDB) for normalize_segment_names: slug form of raw display names.
WITH raw AS (
  SELECT segment_name AS raw_name FROM tv_segments UNION SELECT audience_name FROM device_audience_feed
)
SELECT raw_name, regexp_replace(regexp_replace(replace(replace(lower(raw_name), ' ', '-'), '&', 'and'), '\s*/\s*', '/', 'g'), '\s*-\s*', '-', 'g') AS normalized_name FROM raw WHERE raw_name IS NOT NULL
