-- Each region's one best method.
SELECT DISTINCT ON (region_code) region_code, method, mape_pct
FROM forecast_scores
ORDER BY region_code, mape_pct, method
