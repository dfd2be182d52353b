SELECT
    source_file,
    count(*) AS rows_loaded,
    count(rescued_data) AS rows_rescued,
    min(period) AS first_period,
    max(period) AS last_period
FROM ingest_raw
GROUP BY ALL
