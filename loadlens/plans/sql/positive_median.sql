SELECT
    region_code,
    count(*) AS positive_hours,
    list(demand_mwh ORDER BY isnan(demand_mwh), demand_mwh)[(count(*) + 1) // 2] AS median_mwh
FROM dedupe_latest
WHERE demand_mwh > 0
GROUP BY ALL
