WITH days AS (
    SELECT
        *,
        list(avg_load_mw) OVER (
            PARTITION BY min_hours, region_code ORDER BY day_utc ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
        ) AS earlier,
        max(day_utc) OVER (PARTITION BY min_hours) - day_utc AS age
    FROM (SELECT *, unnest([16, 20, 24]) AS min_hours FROM daily_rollup)
    WHERE hours_ok >= min_hours
), misses AS (
    SELECT
        *,
        unnest(['yesterday', 'last_week', 'ma7']) AS method,
        abs(unnest([earlier[-1], earlier[-7], list_avg(earlier)]) - avg_load_mw) AS miss
    FROM (SELECT *, unnest([30, 90, 365]) AS window_days FROM days)
    WHERE age < window_days
), scores AS (
    SELECT
        window_days, min_hours, region_code, region_name, method,
        round(mean(miss / avg_load_mw) * 100, 2) AS mape,
        round(mean(miss), 1) AS mae,
        count(*) AS days
    FROM misses
    WHERE miss IS NOT NULL
    GROUP BY ALL
)
SELECT
    window_days,
    min_hours,
    method,
    count(*) AS score_rows,
    sum(days)::BIGINT AS days_scored,
    mean(mape) AS avg_mape_pct,
    count(*) FILTER (mape = least_mape) AS wins_by_mape,
    count(*) FILTER (mae = least_mae) AS wins_by_mae
FROM (
    SELECT *, min(mape) OVER rivals AS least_mape, min(mae) OVER rivals AS least_mae
    FROM scores
    WINDOW rivals AS (PARTITION BY window_days, min_hours, region_code)
)
GROUP BY ALL
