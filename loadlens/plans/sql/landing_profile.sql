SELECT
    respondent AS region_code,
    count(source_file) AS rows_landed,
    min(period) AS first_period,
    max(period) AS last_period
FROM raw_demand
GROUP BY ALL
