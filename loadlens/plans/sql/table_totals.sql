-- Rows, regions and control total of the six derived tables; one without rows is listed too.
SELECT
    table_name,
    count(region_code) AS row_count,
    count(DISTINCT region_code) AS regions,
    coalesce(sum(figure), 0) AS control_total
FROM (SELECT unnest(['hourly', 'coverage', 'daily', 'monthly', 'growth', 'forecast_eval']) AS table_name)
LEFT JOIN (
    SELECT 'hourly' AS table_name, region_code, if(quality_flag = 'ok', demand_mwh, 0) AS figure FROM clean_hourly
    UNION ALL SELECT 'coverage', region_code, hours_expected FROM coverage
    UNION ALL SELECT 'daily', region_code, peak_load_mw FROM daily_rollup
    UNION ALL SELECT 'monthly', region_code, energy_mwh FROM monthly_rollup
    UNION ALL SELECT 'growth', region_code, avg_load_last_12_mw FROM growth_report
    UNION ALL SELECT 'forecast_eval', region_code, days_scored FROM forecast_scores
) USING (table_name)
GROUP BY ALL
