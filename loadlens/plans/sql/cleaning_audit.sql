SELECT
    count(*) AS raw_rows,
    count(*) FILTER (region_code IS NULL OR hour_utc IS NULL) AS rejected_rows,
    (SELECT count(*) FROM clean_hourly) AS cleaned_rows,
    (SELECT count(*) FROM ranked_deliveries WHERE type = 'D' AND preference > 1) AS duplicates_removed,
    (SELECT count(demand_raw) FROM clean_hourly WHERE quality_flag = 'missing') AS non_numeric_values
FROM raw_rows
WHERE type = 'D'
