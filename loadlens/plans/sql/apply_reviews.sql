SELECT
    region_code,
    date_trunc('month', hour_utc)::DATE AS month_utc,
    count(*) FILTER (ok) AS hours_ok,
    count(*) FILTER (NOT ok) AS hours_restored,
    count(*) FILTER (verdict = 'fault') AS hours_excluded,
    avg(demand_mwh) FILTER (ok) AS avg_load_mw,
    max(demand_mwh) FILTER (ok) AS peak_load_mw,
    avg(demand_mwh) FILTER (verdict IS DISTINCT FROM 'fault') AS reviewed_avg_load_mw,
    max(demand_mwh) FILTER (verdict IS DISTINCT FROM 'fault') AS reviewed_peak_load_mw
FROM (SELECT *, quality_flag = 'ok' AS ok FROM clean_hourly)
LEFT JOIN (
    SELECT
        region_code,
        make_timestamp(epoch_us(hour_utc)) AS hour_utc,
        last(verdict ORDER BY reviewed_at, review_id) AS verdict
    FROM flag_reviews
    WHERE verdict IN ('fault', 'real')
    GROUP BY ALL
) USING (region_code, hour_utc)
WHERE ok OR (quality_flag IN ('spike', 'drop') AND isfinite(demand_mwh) AND verdict = 'real')
GROUP BY ALL
