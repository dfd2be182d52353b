-- A download and one restart, followed request by request. Each row is the state after one step.
WITH RECURSIVE steps AS (
    SELECT DISTINCT
        download_id, respondent, 0 AS step, 1 AS run, 'open' AS status,
        0::BIGINT AS next_offset, 1::BIGINT AS next_try, 5 AS tries_left, NULL::BIGINT AS request_id
    FROM answers
    UNION ALL
    SELECT
        s.download_id,
        s.respondent,
        step + 1,
        run + (s.status = 'failed')::INT,
        CASE WHEN accepted THEN if(len(records) = 0 OR page_offset + page_length >= total, 'complete', 'open')
            WHEN again AND tries_left > 1 THEN 'open' ELSE 'failed' END,
        if(accepted, page_offset + page_length, next_offset),
        if(accepted, 1, next_try + 1),
        if(again AND tries_left > 1, tries_left - 1, 5),
        a.request_id
    FROM steps AS s
    LEFT JOIN answers AS a ON a.download_id = s.download_id AND a.respondent = s.respondent
        AND page_offset = next_offset AND try_no = next_try
    WHERE s.status = 'open' OR (s.status = 'failed' AND run = 1)
)
SELECT steps.*, page_offset, requested_at, elapsed_ms, total, records
FROM steps
LEFT JOIN answers USING (request_id)
