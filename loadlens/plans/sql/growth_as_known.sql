-- Ratios are cut to twelve places, so that the order of summation cannot break a true tie.
WITH kept AS (
    SELECT *
    FROM (
        SELECT *, unnest([DATE '2024-04-01', DATE '2025-01-01', DATE '2025-04-01']) AS as_of
        FROM ranked_deliveries
        WHERE type = 'D'
    )
    WHERE ingested_at < as_of
    QUALIFY preference = min(preference) OVER (PARTITION BY as_of, region_code, hour_utc)
), middles AS (
    SELECT as_of, region_code, list(demand_mwh ORDER BY demand_mwh)[(count(*) + 1) // 2] AS middle
    FROM kept
    WHERE demand_mwh > 0
    GROUP BY ALL
), usable AS (
    SELECT *, date_trunc('month', hour_utc) AS month_utc
    FROM kept
    JOIN middles USING (as_of, region_code)
    WHERE isfinite(demand_mwh) AND demand_mwh BETWEEN middle * 0.2::DOUBLE AND middle * 3
        AND hour_utc < date_trunc('month', as_of)
), loads AS (
    SELECT
        as_of,
        region_code,
        region_name,
        avg(demand_mwh) FILTER (years_back = 0) AS avg_load_last_12_mw,
        avg(demand_mwh) FILTER (years_back = 1) AS avg_load_prior_12_mw,
        round(avg_load_last_12_mw / avg_load_prior_12_mw, 12) AS ratio
    FROM (
        SELECT *, date_diff('month', month_utc, max(month_utc) OVER (PARTITION BY as_of)) // 12 AS years_back
        FROM usable
    )
    GROUP BY 1, 2, 3
)
SELECT
    * EXCLUDE (ratio),
    round((ratio - 1) * 100, 2) AS yoy_growth_pct,
    rank() OVER (PARTITION BY as_of, region_code = 'TOTAL' ORDER BY ratio DESC NULLS LAST)::INT AS yoy_rank
FROM loads
