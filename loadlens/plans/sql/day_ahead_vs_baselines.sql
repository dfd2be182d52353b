WITH announced AS (
    SELECT region_code, hour_utc::DATE AS day_utc, mean(forecast_mwh) AS day_ahead
    FROM usable_day_ahead
    GROUP BY ALL
    HAVING count(*) >= 20
)
SELECT
    region_code,
    method,
    mean(abs(avg_load_mw - prediction) / avg_load_mw) * 100 AS mape_pct,
    mean(abs(avg_load_mw - prediction)) AS mae_mw,
    mean(prediction - avg_load_mw) AS bias_mw,
    count(*) AS days_scored
FROM (SELECT * FROM evaluation_window JOIN announced USING (region_code, day_utc) WHERE last_week IS NOT NULL)
UNPIVOT (prediction FOR method IN (yesterday, last_week, ma7, day_ahead))
GROUP BY ALL
