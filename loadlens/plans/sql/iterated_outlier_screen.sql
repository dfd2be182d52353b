WITH RECURSIVE passes AS (
    SELECT
        region_code, date_trunc('month', hour_utc)::DATE AS month_utc,
        count(*) AS hours_ok, 0 AS rounds, list(demand_mwh) AS remaining
    FROM usable_readings
    GROUP BY 1, 2
    UNION ALL
    SELECT region_code, month_utc, hours_ok, rounds + 1, kept
    FROM (
        SELECT *, list_filter(remaining, lambda v: abs(v - centre) <= 3 * spread + 0.000001) AS kept
        FROM (SELECT *, list_avg(remaining) AS centre, list_stddev_pop(remaining) AS spread FROM passes)
    )
    WHERE rounds < 10 AND len(kept) < len(remaining)
)
SELECT DISTINCT ON (region_code, month_utc)
    region_code,
    month_utc,
    hours_ok,
    hours_ok - len(remaining) AS hours_removed,
    rounds,
    list_avg(remaining) AS screened_avg_mw,
    list_max(remaining) AS screened_peak_mw
FROM passes
ORDER BY rounds DESC
