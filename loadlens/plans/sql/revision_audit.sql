SELECT
    region_code,
    hour_utc,
    count(*) AS deliveries,
    count(DISTINCT [demand_raw]) AS distinct_values,
    last(demand_raw ORDER BY preference) AS original_value,
    last(source_file ORDER BY preference) AS original_file,
    first(demand_raw ORDER BY preference) AS kept_value,
    first(source_file ORDER BY preference) AS kept_file,
    quality_flag,
    quality_flag != 'ok' AND 0 < count(*) FILTER (
        isfinite(delivery.demand_mwh) AND delivery.demand_mwh BETWEEN median_mwh * 0.2::DOUBLE AND median_mwh * 3
    ) AS displaced_good
FROM ranked_deliveries AS delivery
JOIN flag_quality USING (region_code, hour_utc)
WHERE type = 'D' AND delivery.deliveries > 1
GROUP BY region_code, hour_utc, quality_flag
HAVING distinct_values > 1
