SELECT
    ingested_at::DATE AS load_day_utc,
    region_code,
    count(*) AS rows_loaded,
    count(rescued_data) AS rows_rescued,
    count(*) - count(hour_utc) AS bad_periods,
    max(floor((epoch(ingested_at) - epoch(hour_utc)) / 3600))::BIGINT AS max_delay_hours
FROM raw_rows
GROUP BY ALL
