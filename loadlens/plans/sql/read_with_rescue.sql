SELECT
    record ->> 'period' AS period,
    record ->> 'respondent' AS respondent,
    record ->> 'respondent-name' AS respondent_name,
    record ->> 'type' AS type,
    record ->> 'value' AS value,
    record ->> 'value-units' AS value_units,
    CASE WHEN record IS NULL THEN json_object('_corrupt_record', line)
        WHEN len(extra) > 0 THEN to_json(map(extra, list_transform(extra, lambda name: json_extract(record, name))))
    END::VARCHAR AS rescued_data,
    CASE WHEN record IS NULL THEN '_corrupt_record' WHEN len(extra) > 0 THEN array_to_string(list_sort(extra), ',') END
        AS rescued_fields,
    source_file,
    ingested_at
FROM (
    SELECT
        *,
        list_filter(
            list_distinct(json_keys(record)),
            lambda name: name NOT IN ('period', 'respondent', 'respondent-name', 'type', 'value', 'value-units')
        ) AS extra
    FROM landed_records
)
