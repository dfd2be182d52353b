WITH regions AS (
    SELECT
        region_code,
        max(hour_utc) AS last_hour_utc,
        max(hour_utc) FILTER (quality_flag = 'ok') AS last_ok_hour_utc
    FROM (SELECT * FROM clean_hourly UNION ALL BY NAME SELECT region_code FROM manifest_entries)
    GROUP BY ALL
)
SELECT
    *,
    date_diff('hour', last_ok_hour_utc, max(last_ok_hour_utc) OVER ()) AS hours_behind,
    CASE
        WHEN hours_behind <= 24 THEN 'current'
        WHEN hours_behind > 24 THEN 'stale'
        WHEN last_hour_utc IS NOT NULL THEN 'unusable'
        ELSE 'absent'
    END AS status
FROM regions
