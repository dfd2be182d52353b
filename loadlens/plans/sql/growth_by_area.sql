WITH regions AS (
    SELECT
        split_part(region_code, '-', 1) AS area_code,
        mean(demand_mwh) FILTER (years_back = 1) AS earlier,
        mean(demand_mwh) FILTER (years_back = 0) - earlier AS added
    FROM compared_hours
    WHERE region_code != 'TOTAL'
    GROUP BY region_code
    HAVING added IS NOT NULL
)
SELECT
    area_code,
    area_name,
    count(*) AS regions,
    sum(earlier) AS prior_load_mw,
    sum(added) AS added_mw,
    round(added_mw / prior_load_mw * 100, 2) AS yoy_growth_pct,
    added_mw / nullif((SELECT sum(added) FROM regions), 0) AS share_of_added
FROM regions
LEFT JOIN grid_areas USING (area_code)
GROUP BY 1, 2
