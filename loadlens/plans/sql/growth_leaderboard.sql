SELECT
    region_code, region_name, yoy_rank, yoy_growth_pct, cagr_4y_pct,
    floor(avg_load_last_12_mw + 0.5) AS avg_load_last_12_mw,
    worst_month_completeness_last_12
FROM growth_report
