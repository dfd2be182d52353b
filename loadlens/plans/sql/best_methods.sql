SELECT region_code, region_name, method, mape_pct, mae_mw
FROM forecast_scores
QUALIFY mape_pct = min(mape_pct) OVER (PARTITION BY region_code)
