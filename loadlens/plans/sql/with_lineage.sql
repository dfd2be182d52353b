SELECT line, file_path AS source_file, TIMESTAMP '2025-04-20 06:00:00' AS ingested_at
FROM landing_lines
WHERE regexp_extract(file_path, '[^/]*$') GLOB 'demand_*.json'
