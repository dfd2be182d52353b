SELECT region_code, hour_utc, ingested_at, source_file, demand_raw, region_name, units, deliveries, demand_mwh
FROM ranked_deliveries
WHERE type = 'D' AND preference = 1
