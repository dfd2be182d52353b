SELECT
    region_code, region_name, pct_usable, yoy_rank, yoy_growth_pct,
    day_utc AS latest_day_utc,
    avg_load_mw AS latest_avg_load_mw,
    method AS best_method,
    mape_pct AS best_mape_pct
FROM coverage_report
JOIN (
    SELECT DISTINCT ON (region_code) region_code, region_name FROM clean_hourly ORDER BY hour_utc DESC
) USING (region_code)
LEFT JOIN (
    SELECT DISTINCT ON (region_code) region_code, yoy_rank, yoy_growth_pct FROM growth_report ORDER BY yoy_rank
) USING (region_code)
LEFT JOIN (
    SELECT DISTINCT ON (region_code) region_code, day_utc, avg_load_mw FROM qualified_days ORDER BY day_utc DESC
) USING (region_code)
LEFT JOIN chosen_methods USING (region_code)
