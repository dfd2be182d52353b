SELECT region_code, min(hour_utc) AS start_hour_utc, max(hour_utc) AS end_hour_utc, count(*) AS hours, demand_mwh
FROM (
    SELECT *, hour_utc - to_hours(row_number() OVER (PARTITION BY region_code, demand_mwh ORDER BY hour_utc)) AS run
    FROM usable_readings
)
GROUP BY region_code, demand_mwh, run
HAVING count(*) >= 6
