WITH best AS (
    SELECT region_code, min(mape_pct) AS best_mape_pct FROM forecast_scores GROUP BY ALL
), hours AS (
    SELECT region_code, count(*) FILTER (quality_flag <> 'ok') AS hours_flagged, 2160 - count(*) AS hours_absent
    FROM clean_hourly
    WHERE (SELECT latest_day_utc FROM qualified_day_stats) - hour_utc::DATE BETWEEN 0 AND 89
    GROUP BY ALL
)
SELECT
    region_code,
    best_mape_pct,
    rank() OVER (ORDER BY best_mape_pct DESC)::INT AS difficulty_rank,
    best_mape_pct / nullif((SELECT quantile_disc(best_mape_pct, 0.5) FROM best), 0) AS ratio_to_median,
    hours_flagged,
    hours_absent
FROM best
JOIN hours USING (region_code)
