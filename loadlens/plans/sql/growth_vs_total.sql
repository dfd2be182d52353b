SELECT *, round(yoy_growth_pct - total_yoy_growth_pct, 2) AS gap_points
FROM (
    SELECT
        region_code, region_name, yoy_growth_pct,
        (SELECT min(yoy_growth_pct) FROM growth_report WHERE is_national AND yoy_rank = 1) AS total_yoy_growth_pct
    FROM growth_report
    WHERE NOT is_national
)
