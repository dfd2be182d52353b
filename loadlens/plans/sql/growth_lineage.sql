SELECT
    *,
    energy_mwh / sum(hours_ok) OVER whole_period AS contribution_mw,
    sum(energy_mwh) OVER other_files / sum(hours_ok) OVER other_files AS avg_load_without_mw
FROM (
    SELECT
        region_code,
        region_name,
        growth_period,
        source_file,
        count(*) AS hours_ok,
        sum(demand_mwh) AS energy_mwh,
        min(hour_utc) AS first_hour_utc,
        max(hour_utc) AS last_hour_utc
    FROM usable_readings
    JOIN (
        SELECT
            unnest(['last', 'prior', 'first']) AS growth_period,
            unnest([last_month - INTERVAL 11 MONTH, last_month - INTERVAL 23 MONTH, first_month]) AS opening
        FROM month_bounds
    ) ON date_diff('month', opening, hour_utc) BETWEEN 0 AND 11
    WHERE hour_utc < DATE '2025-04-01'
    GROUP BY ALL
)
WINDOW
    whole_period AS (PARTITION BY region_code, region_name, growth_period),
    other_files AS (whole_period ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
