SELECT
    method,
    round(mean(mape_pct), 2) AS avg_mape_pct,
    min(mape_pct) AS best_region_mape_pct,
    max(mape_pct) AS worst_region_mape_pct
FROM forecast_scores
GROUP BY method
