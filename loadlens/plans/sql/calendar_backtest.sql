WITH days AS (
    SELECT
        own.region_code,
        own.day_utc,
        own.avg_load_mw AS actual,
        max(other.avg_load_mw) FILTER (other.day_utc = own.day_utc - 1) AS yesterday,
        max(other.avg_load_mw) FILTER (other.day_utc = own.day_utc - 7) AS last_week,
        mean(other.avg_load_mw) AS ma7
    FROM evaluation_window AS own
    JOIN qualified_days AS other
        ON other.region_code = own.region_code AND own.day_utc - other.day_utc BETWEEN 1 AND 7
    GROUP BY 1, 2, 3
)
SELECT
    region_code,
    method,
    mean(abs(actual - prediction) / actual) * 100 AS mape_pct,
    mean(abs(actual - prediction)) AS mae_mw,
    count(*) AS days_scored
FROM (SELECT * FROM days WHERE yesterday IS NOT NULL AND last_week IS NOT NULL)
UNPIVOT (prediction FOR method IN (yesterday, last_week, ma7))
GROUP BY ALL
