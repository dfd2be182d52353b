WITH splits AS (
    SELECT
        region_code,
        day_utc AS shift_day_utc,
        count(*) OVER earlier AS days_before,
        count(*) OVER later AS days_after,
        round(mean(residual) OVER later - mean(residual) OVER earlier, 2) AS shift_mw,
        days_before * var_pop(residual) OVER earlier + days_after * var_pop(residual) OVER later AS squares
    FROM (
        SELECT *, avg_load_mw - mean(avg_load_mw) OVER (PARTITION BY region_code, month(day_utc)) AS residual
        FROM qualified_days
    )
    WINDOW
        earlier AS (PARTITION BY region_code ORDER BY day_utc ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        later AS (PARTITION BY region_code ORDER BY day_utc ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT DISTINCT ON (region_code) * EXCLUDE (squares)
FROM splits
WHERE least(days_before, days_after) >= 14
ORDER BY squares, shift_day_utc
