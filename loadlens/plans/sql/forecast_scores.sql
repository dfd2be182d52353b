SELECT
    region_code,
    region_name,
    method,
    round(mean(relative_error) * 100, 2) AS mape_pct,
    round(mean(abs_error_mw), 1) AS mae_mw,
    count(*) AS days_scored
FROM forecast_errors
GROUP BY ALL
