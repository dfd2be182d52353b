-- Qualified days with the three baselines, from the list of up to seven earlier loads.
SELECT
    * EXCLUDE (earlier),
    earlier[-1] AS yesterday,
    earlier[-7] AS last_week,
    list_avg(earlier) AS ma7,
    (SELECT latest_day_utc FROM qualified_day_stats) - day_utc < 90 AS scored
FROM (
    SELECT
        *,
        list(avg_load_mw) OVER (
            PARTITION BY region_code ORDER BY day_utc ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
        ) AS earlier
    FROM qualified_days
)
