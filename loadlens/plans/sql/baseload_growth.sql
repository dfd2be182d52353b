WITH days AS (
    SELECT region_code, years_back, min(demand_mwh) AS base, max(demand_mwh) AS peak
    FROM compared_hours
    GROUP BY region_code, years_back, hour_utc::DATE
    HAVING count(*) >= 20
)
SELECT
    region_code,
    avg(base) FILTER (years_back = 0) AS base_last_mw,
    avg(base) FILTER (years_back = 1) AS base_prior_mw,
    avg(peak) FILTER (years_back = 0) AS peak_last_mw,
    avg(peak) FILTER (years_back = 1) AS peak_prior_mw,
    round((base_last_mw / base_prior_mw - 1) * 100, 2) AS base_growth_pct,
    round((peak_last_mw / peak_prior_mw - 1) * 100, 2) AS peak_growth_pct
FROM days
GROUP BY region_code
HAVING count(DISTINCT years_back) = 2
