SELECT
    download_id,
    respondent,
    sum(rows_fetched)::BIGINT AS "rows",
    sum(api_total)::BIGINT AS api_total,
    sum(pages)::BIGINT AS pages,
    min(first_period) AS first_period,
    max(last_period) AS last_period,
    coalesce(sum(elapsed_ms), 0) / 1000 AS seconds,
    min(start_period) AS start_period,
    make_timestamp(epoch_us(min(requested_at))) AS fetched_at,
    bool_and(status = 'complete') AS complete
FROM download_to_landing
JOIN (
    SELECT download_id, respondent, sum(elapsed_ms) AS elapsed_ms, min(requested_at) AS requested_at
    FROM requests_sent
    WHERE run = 1
    GROUP BY ALL
) USING (download_id, respondent)
JOIN (
    SELECT download_id, respondent, min(start_period) AS start_period FROM api_responses GROUP BY ALL
) USING (download_id, respondent)
GROUP BY download_id, ROLLUP (respondent)
