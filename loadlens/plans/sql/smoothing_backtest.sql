WITH RECURSIVE days AS (
    SELECT *, row_number() OVER (PARTITION BY region_code ORDER BY day_utc) AS day_no FROM predicted_days
), levels AS (
    SELECT
        region_code, unnest([0.2, 0.5, 0.8])::DOUBLE AS alpha, day_no,
        avg_load_mw AS smoothed, NULL::DOUBLE AS miss, avg_load_mw AS actual
    FROM days
    WHERE day_no = 1
    UNION ALL
    SELECT
        days.region_code, alpha, days.day_no,
        alpha * avg_load_mw + (1 - alpha) * smoothed, if(scored, abs(avg_load_mw - smoothed), NULL), avg_load_mw
    FROM levels
    JOIN days ON days.region_code = levels.region_code AND days.day_no = levels.day_no + 1
)
SELECT
    region_code,
    alpha,
    round(mean(miss / actual) * 100, 2) AS mape_pct,
    round(mean(miss), 1) AS mae_mw,
    count(miss) AS days_scored,
    arg_max(smoothed, day_no) AS next_day_mw
FROM levels
GROUP BY ALL
HAVING days_scored > 0
