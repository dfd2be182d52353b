WITH hours AS (
    SELECT *, date_trunc('month', hour_utc)::DATE AS month_utc FROM usable_readings
), peaks AS (
    SELECT DISTINCT ON (month_utc) month_utc, hour_utc AS total_peak_hour_utc, demand_mwh AS total_peak_mw
    FROM hours
    WHERE region_code = 'TOTAL'
    ORDER BY demand_mwh DESC, hour_utc
)
SELECT
    region_code,
    month_utc,
    total_peak_hour_utc,
    total_peak_mw,
    max(demand_mwh) AS own_peak_mw,
    max(demand_mwh) FILTER (hour_utc = total_peak_hour_utc) AS coincident_load_mw,
    coincident_load_mw / own_peak_mw AS coincidence_factor
FROM hours
JOIN peaks USING (month_utc)
WHERE region_code != 'TOTAL'
GROUP BY 1, 2, 3, 4
