SELECT
    download_id,
    respondent,
    arg_max(status, step) AS status,
    count(total) AS pages,
    coalesce(sum(len(records)), 0)::BIGINT AS rows_fetched,
    arg_max(total, step) AS api_total,
    first(records[1] ->> 'period' ORDER BY step) FILTER (len(records) > 0) AS first_period,
    last(records[-1] ->> 'period' ORDER BY step) FILTER (len(records) > 0) AS last_period,
    count(request_id) AS requests
FROM requests_sent
WHERE run = 1
GROUP BY 1, 2
