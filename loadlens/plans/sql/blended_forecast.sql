WITH days AS (
    SELECT *, yesterday / ma7 - 1 AS x, last_week / ma7 - 1 AS y, avg_load_mw / ma7 - 1 AS z, (NOT scored)::INT AS w
    FROM predicted_days
    WHERE last_week IS NOT NULL
), fits AS (
    SELECT
        region_code,
        sum(w)::BIGINT AS days_trained,
        sum(w * x * x) + 0.001 AS xx,
        sum(w * y * y) + 0.001 AS yy,
        sum(w * x * y) AS xy,
        (sum(w * y * z) - xy * sum(w * x * z) / xx) / (yy - xy * xy / xx) AS b,
        (sum(w * x * z) - xy * b) / xx AS a
    FROM days
    GROUP BY region_code
)
SELECT
    region_code,
    days_trained,
    count(*) AS days_scored,
    round(a, 4) AS weight_yesterday,
    round(b, 4) AS weight_last_week,
    round(mean(abs(z - a * x - b * y) / (1 + z)) * 100, 4) AS mape_pct,
    round(mean(abs(z) / (1 + z)) * 100, 4) AS ma7_mape_pct
FROM days
JOIN fits USING (region_code)
WHERE scored
GROUP BY ALL
