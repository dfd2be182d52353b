-- Ratios are cut to twelve places, so that the order of summation cannot break a true tie.
WITH spans AS (
    SELECT
        own.region_code, own.month_utc, other.energy, other.hours,
        date_diff('month', other.month_utc, own.month_utc) // 12 AS years_back
    FROM region_months AS own
    JOIN region_months AS other ON other.region_code = own.region_code AND other.month_utc <= own.month_utc
), loads AS (
    SELECT
        region_code,
        month_utc,
        sum(energy) FILTER (years_back = 0) / sum(hours) FILTER (years_back = 0) AS avg_load_last_12_mw,
        sum(energy) FILTER (years_back = 1) / sum(hours) FILTER (years_back = 1) AS avg_load_prior_12_mw,
        count(*) FILTER (years_back = 0)::INT AS months_last,
        count(*) FILTER (years_back = 1)::INT AS months_prior,
        round(avg_load_last_12_mw / avg_load_prior_12_mw, 12) AS ratio
    FROM spans
    GROUP BY 1, 2
)
SELECT
    * EXCLUDE (ratio),
    round((ratio - 1) * 100, 2) AS yoy_growth_pct,
    rank() OVER (PARTITION BY month_utc, region_code = 'TOTAL' ORDER BY ratio DESC NULLS LAST)::INT AS yoy_rank
FROM loads
