SELECT region_code, region_name, hour_utc, demand_mwh, demand_raw, units, source_file, ingested_at, deliveries
FROM dedupe_latest
