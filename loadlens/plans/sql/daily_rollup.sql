SELECT
    region_code,
    region_name,
    hour_utc::DATE AS day_utc,
    mean(demand_mwh) AS avg_load_mw,
    max(demand_mwh) AS peak_load_mw,
    count(demand_mwh) AS hours_ok
FROM usable_readings
GROUP BY 1, 2, 3
