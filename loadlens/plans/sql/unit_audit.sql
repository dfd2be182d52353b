SELECT
    region_code,
    units,
    mwh_per_unit,
    count(*) AS hours,
    count(*) FILTER (hour.quality_flag = 'ok') AS hours_ok,
    if(mwh_per_unit IS NULL, NULL, count(*) FILTER (
        isfinite(converted) AND converted BETWEEN median_mwh * 0.2::DOUBLE AND median_mwh * 3
    )) AS hours_ok_if_converted
FROM (
    SELECT
        *,
        (MAP {'kwh': 0.001, 'mwh': 1, 'megawatthours': 1, 'gwh': 1000})[lower(trim(units))]::DOUBLE AS mwh_per_unit,
        demand_mwh * mwh_per_unit AS converted
    FROM clean_hourly
) AS hour
LEFT JOIN positive_median USING (region_code)
GROUP BY 1, 2, 3
