SELECT
    download_id,
    respondent,
    max(run) = 2 AS resumed,
    arg_max(status, step) AS status,
    count(total) AS pages,
    coalesce(sum(len(records)), 0)::BIGINT AS rows_landed,
    count(request_id) FILTER (run = 2) AS requests_after_restart
FROM requests_sent
GROUP BY 1, 2
