SELECT
    download_id, respondent, page_offset, record_no, api_total,
    record ->> 'period' AS period,
    record ->> 'value' AS value,
    record::VARCHAR AS payload
FROM (
    SELECT *, total AS api_total, unnest(records) AS record, unnest(range(len(records)))::INT AS record_no
    FROM requests_sent
    WHERE run = 1
)
