SELECT
    make_timestamp(epoch_us(requested_at))::DATE AS day_utc,
    CASE
        WHEN http_status = 200 THEN if(accepted, 'accepted', 'unreadable')
        WHEN NOT again THEN 'refused'
        WHEN http_status = 429 THEN 'throttled'
        WHEN http_status >= 500 THEN 'server_error'
        ELSE 'network_error'
    END AS outcome,
    count(*) AS requests,
    coalesce(sum(len(answer.records)), 0)::BIGINT AS records,
    mean(elapsed_ms) AS avg_elapsed_ms,
    max(elapsed_ms) AS max_elapsed_ms
FROM answers AS answer
GROUP BY 1, 2
