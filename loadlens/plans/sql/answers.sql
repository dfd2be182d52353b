-- Recorded requests: whether each calls for another try, and what an acceptable one holds.
SELECT
    *,
    row_number() OVER (PARTITION BY download_id, respondent, page_offset ORDER BY request_id) AS try_no,
    coalesce(http_status IN (429, 500, 502, 503, 504), true) AS again,
    try_cast(body AS JSON) -> '$.response' AS response,
    coalesce(
        http_status = 200 AND page_length > 0 AND json_type(response, '$.data') = 'ARRAY'
            AND regexp_full_match((response -> '$.total')::VARCHAR, '-?\d+|"\d+"'),
        false
    ) AS accepted,
    if(accepted, try_cast(response ->> '$.total' AS BIGINT), NULL) AS total,
    if(accepted, json_extract(response, '$.data[*]'), NULL) AS records
FROM api_responses
