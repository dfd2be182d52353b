SELECT
    count(*) AS rows_total,
    count(rescued_data) AS rows_rescued,
    count(DISTINCT source_file) AS source_files
FROM raw_demand
