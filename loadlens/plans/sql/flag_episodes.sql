WITH flagged AS (
    SELECT
        *,
        hour_utc - to_hours(row_number() OVER (PARTITION BY region_code, quality_flag ORDER BY hour_utc)) AS run,
        count(*) OVER (PARTITION BY split_part(region_code, '-', 1), hour_utc, quality_flag) - 1 AS others
    FROM clean_hourly
    WHERE quality_flag != 'ok'
)
SELECT
    region_code,
    min(hour_utc) AS start_hour_utc,
    max(hour_utc) AS end_hour_utc,
    quality_flag,
    count(*) AS hours,
    arg_min(others, hour_utc) AS regions_alongside
FROM flagged
GROUP BY region_code, quality_flag, run
