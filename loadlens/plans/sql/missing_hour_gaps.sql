SELECT
    region_code,
    previous + INTERVAL 1 HOUR AS gap_start_utc,
    hour_utc - INTERVAL 1 HOUR AS gap_end_utc,
    date_diff('hour', previous, hour_utc) - 1 AS hours_missing
FROM (SELECT *, lag(hour_utc) OVER (PARTITION BY region_code ORDER BY hour_utc) AS previous FROM clean_hourly)
WHERE hours_missing > 0
