WITH drifted AS (
    SELECT
        source_file,
        period,
        unnest(if(json_type(rescued) = 'OBJECT', list_distinct(json_keys(rescued)), ['_corrupt_record']))
            AS field_name
    FROM (SELECT *, try_cast(rescued_data AS JSON) AS rescued FROM raw_demand WHERE rescued_data IS NOT NULL)
)
SELECT
    source_file, field_name, count(*) AS rows_affected, rows_in_file,
    min(period) AS first_period,
    max(period) AS last_period
FROM drifted
JOIN (SELECT source_file, count(*) AS rows_in_file FROM raw_demand GROUP BY ALL) USING (source_file)
GROUP BY ALL
