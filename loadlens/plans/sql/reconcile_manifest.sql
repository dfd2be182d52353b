SELECT
    folder,
    region_code,
    count(source_file) AS rows_landed,
    max(fetched) AS rows_fetched,
    max(reported) AS api_total,
    rows_landed - api_total AS difference,
    coalesce(rows_landed = rows_fetched AND rows_fetched = api_total, false) AS counts_match
FROM (
    SELECT regexp_extract(source_file, '(?s)^(.*)/', 1) AS folder, respondent AS region_code, source_file
    FROM raw_demand
    UNION ALL BY NAME
    SELECT folder, region_code, rows_fetched AS fetched, api_total AS reported FROM manifest_entries
)
GROUP BY 1, 2
