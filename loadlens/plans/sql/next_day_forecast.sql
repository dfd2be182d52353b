WITH histories AS (
    SELECT region_code, max(day_utc) + 1 AS forecast_day_utc, list(avg_load_mw ORDER BY day_utc DESC) AS loads
    FROM qualified_days
    GROUP BY ALL
), margins AS (
    SELECT
        region_code,
        method,
        list(abs_error_mw ORDER BY abs_error_mw)[(9 * count(*) + 9) // 10] AS margin_mw,
        count(*) AS errors_used
    FROM forecast_errors
    GROUP BY ALL
)
SELECT
    region_code,
    forecast_day_utc,
    method,
    CASE method WHEN 'yesterday' THEN loads[1] WHEN 'last_week' THEN loads[7] ELSE list_avg(loads[1:7]) END
        AS prediction_mw,
    margin_mw,
    errors_used
FROM chosen_methods
JOIN margins USING (region_code, method)
JOIN histories USING (region_code)
