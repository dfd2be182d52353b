SELECT
    *,
    rank() OVER (rivals ORDER BY mape_pct)::INT AS mape_rank,
    rank() OVER (rivals ORDER BY mae_mw)::INT AS mae_rank,
    round(mape_pct - min(mape_pct) OVER rivals, 2) AS mape_gap_points
FROM forecast_scores
WINDOW rivals AS (PARTITION BY region_code)
