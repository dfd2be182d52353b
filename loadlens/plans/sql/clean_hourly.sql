SELECT
    region_code, region_name, hour_utc, kept.demand_mwh, demand_raw, units, quality_flag,
    source_file, ingested_at
FROM dedupe_latest AS kept
JOIN flag_quality USING (region_code, hour_utc)
