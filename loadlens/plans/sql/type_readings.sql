SELECT region_code, region_name, hour_utc, demand_mwh, demand_raw, units, source_file, ingested_at
FROM ranked_deliveries
WHERE type = 'D'
