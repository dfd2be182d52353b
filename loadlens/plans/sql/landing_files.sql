SELECT *, count(*) FILTER (is_data) OVER (PARTITION BY folder) AS data_files_in_folder
FROM (
    SELECT
        file_path,
        regexp_extract(file_path, '(?s)^(.*)/', 1) AS folder,
        regexp_extract(file_path, '[^/]*$') AS file_name,
        sum(strlen(line) + 1)::BIGINT AS size_bytes,
        count(*) AS line_count,
        make_timestamp(epoch_us(max(modified_at))) AS modified_at,
        file_name GLOB 'demand_*.json' AS is_data
    FROM landing_lines
    GROUP BY file_path
)
