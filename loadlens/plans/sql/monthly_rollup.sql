SELECT
    region_code,
    region_name,
    date_trunc('month', day_utc)::DATE AS month_utc,
    sum(day.avg_load_mw * day.hours_ok) AS energy_mwh,
    energy_mwh / sum(day.hours_ok) AS avg_load_mw,
    max(day.peak_load_mw) AS peak_load_mw,
    sum(day.hours_ok)::BIGINT AS hours_ok,
    round(sum(day.hours_ok) / date_diff('hour', month_utc, month_utc + INTERVAL 1 MONTH), 4) AS completeness
FROM daily_rollup AS day
GROUP BY 1, 2, 3
