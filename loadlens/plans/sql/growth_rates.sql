SELECT
    * EXCLUDE (yearly, overall),
    region_code = 'TOTAL' AS is_national,
    round((yearly - 1) * 100, 2) AS yoy_growth_pct,
    round((sqrt(sqrt(overall)) - 1) * 100, 2) AS cagr_4y_pct
FROM (
    SELECT
        *,
        avg_load_last_12_mw / avg_load_prior_12_mw AS yearly,
        avg_load_last_12_mw / avg_load_first_12_mw AS overall
    FROM period_averages
)
