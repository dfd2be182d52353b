WITH fields AS (
    SELECT source_file, field.key AS field_name, field.type
    FROM landed_records, LATERAL json_each(record) AS field
    QUALIFY field.id = max(field.id) OVER (PARTITION BY record_id, field.key)
)
SELECT
    field_name,
    CASE WHEN type = 'VARCHAR' THEN 'string'
        WHEN type IN ('BOOLEAN', 'NULL', 'OBJECT', 'ARRAY') THEN lower(type) ELSE 'number' END AS json_type,
    count(*) AS records,
    count(DISTINCT source_file) AS files,
    min(source_file) AS first_file,
    field_name IN ('period', 'respondent', 'respondent-name', 'type', 'value', 'value-units') AS expected
FROM fields
GROUP BY ALL
