WITH judged AS (
    SELECT
        *,
        demand_mwh > 0 AND (NOT isfinite(demand_mwh) OR demand_mwh > spike_factor * median_mwh) AS high,
        demand_mwh > 0 AND NOT high AND demand_mwh < drop_factor * median_mwh AS low,
        demand_mwh > 0 AND NOT high AND NOT low AS fine
    FROM (
        SELECT *, unnest([0.1, 0.2, 0.5])::DOUBLE AS drop_factor
        FROM (SELECT *, unnest([2, 3, 5])::DOUBLE AS spike_factor FROM attach_median)
    )
)
SELECT
    region_code,
    spike_factor,
    drop_factor,
    count(*) FILTER (high) AS hours_spike,
    count(*) FILTER (low) AS hours_drop,
    count(*) FILTER (fine) AS hours_ok,
    mean(demand_mwh) FILTER (fine) AS avg_load_mw
FROM judged
GROUP BY ALL
