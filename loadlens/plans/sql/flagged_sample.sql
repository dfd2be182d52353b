SELECT * EXCLUDE (region_name, units, source_file, ingested_at)
FROM clean_hourly
WHERE quality_flag != 'ok'
QUALIFY row_number() OVER (ORDER BY region_code, hour_utc) <= 100
