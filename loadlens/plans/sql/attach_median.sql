SELECT region_code, hour_utc, demand_mwh, median_mwh
FROM dedupe_latest
LEFT JOIN positive_median USING (region_code)
