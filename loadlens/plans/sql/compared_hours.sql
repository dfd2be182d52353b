-- Usable hours of the last (0 years back) and the prior (1 year back) twelve closed months.
SELECT region_code, hour_utc, demand_mwh, months_back // 12 AS years_back
FROM (
    SELECT *, date_diff('month', date_trunc('month', hour_utc), (SELECT last_month FROM month_bounds)) AS months_back
    FROM usable_readings
)
WHERE months_back BETWEEN 0 AND 23
