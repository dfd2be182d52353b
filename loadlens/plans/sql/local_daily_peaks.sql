WITH zoned AS (
    SELECT
        region_code, hour_utc, demand_mwh,
        coalesce(known.name, 'UTC') AS zone_name,
        timezone(zone_name, timezone('UTC', hour_utc)) AS wall_clock
    FROM usable_readings
    LEFT JOIN grid_areas ON area_code = split_part(region_code, '-', 1)
    LEFT JOIN pg_timezone_names() AS known ON known.name = time_zone
)
SELECT
    region_code,
    wall_clock::DATE AS day_local,
    zone_name AS time_zone,
    count(*) AS hours_ok,
    mean(demand_mwh) AS avg_load_mw,
    max(demand_mwh) AS peak_load_mw,
    first(hour_utc ORDER BY demand_mwh DESC, hour_utc) AS peak_hour_utc,
    hour(first(wall_clock ORDER BY demand_mwh DESC, hour_utc))::INT AS peak_hour_local
FROM zoned
GROUP BY ALL
