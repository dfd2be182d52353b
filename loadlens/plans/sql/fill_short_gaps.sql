WITH gaps AS (
    SELECT
        region_code, hour_utc, demand_mwh,
        date_diff('hour', hour_utc, lead(hour_utc) OVER in_order) AS width,
        lead(demand_mwh) OVER in_order - demand_mwh AS rise
    FROM usable_readings
    WINDOW in_order AS (PARTITION BY region_code ORDER BY hour_utc)
), estimates AS (
    SELECT region_code, hour_utc + to_hours(step) AS hour_utc, demand_mwh + rise * step / width AS estimate
    FROM (SELECT *, unnest(range(1, width)) AS step FROM gaps WHERE width <= 7)
)
SELECT region_code, hour_utc, demand_mwh, 'observed' AS origin FROM usable_readings
UNION ALL
SELECT region_code, hour_utc, estimate, if(quality_flag IS NULL, 'filled', 'replaced')
FROM estimates
LEFT JOIN clean_hourly USING (region_code, hour_utc)
