-- Deliveries of every kind, numbered from the one that is kept.
SELECT
    *,
    row_number() OVER (
        same_hour ORDER BY ingested_at DESC, source_file DESC,
            demand_raw DESC NULLS LAST, region_name DESC NULLS LAST, units DESC NULLS LAST
    ) AS preference,
    count(*) OVER same_hour AS deliveries
FROM raw_rows
WHERE region_code IS NOT NULL AND hour_utc IS NOT NULL
WINDOW same_hour AS (PARTITION BY type, region_code, hour_utc)
