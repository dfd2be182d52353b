WITH slots AS (
    SELECT
        region_code,
        max(demand_mwh) FILTER (years_back = 0) AS later,
        max(demand_mwh) FILTER (years_back = 1) AS earlier,
        count(*) = 2 AS paired
    FROM compared_hours
    GROUP BY region_code, strftime(hour_utc, '%m-%d %H')
)
SELECT
    region_code,
    count(later) AS hours_last,
    count(earlier) AS hours_prior,
    count(*) FILTER (paired) AS hours_matched,
    round((sum(later) / sum(earlier) - 1) * 100, 2) AS energy_growth_pct,
    round((avg(later) / avg(earlier) - 1) * 100, 2) AS load_growth_pct,
    round((sum(later) FILTER (paired) / sum(earlier) FILTER (paired) - 1) * 100, 2) AS matched_growth_pct
FROM slots
GROUP BY region_code
HAVING hours_last > 0 AND hours_prior > 0
