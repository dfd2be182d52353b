WITH months AS (
    SELECT
        region_code, hours, month(month_utc) AS season,
        date_diff('month', DATE '2000-01-01', month_utc) AS t, ln(energy / hours) AS y
    FROM region_months
), centred AS (
    SELECT region_code, hours, t - mean_t AS t, y - mean_y AS y
    FROM months
    JOIN (
        SELECT region_code, season, weighted_avg(t, hours) AS mean_t, weighted_avg(y, hours) AS mean_y
        FROM months
        GROUP BY 1, 2
    ) USING (region_code, season)
), slopes AS (
    SELECT region_code, sum(hours * t * y) / nullif(sum(hours * t * t), 0) AS b FROM centred GROUP BY ALL
)
SELECT
    region_code,
    count(*) AS months_used,
    round((exp(12 * b) - 1) * 100, 4) AS trend_growth_pct,
    round(sqrt(sum(hours * pow(y - b * t, 2)) / sum(hours)) * 100, 4) AS residual_pct
FROM centred
JOIN slopes USING (region_code)
GROUP BY region_code, b
