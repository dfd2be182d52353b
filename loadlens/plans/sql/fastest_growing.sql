SELECT region_code, region_name, yoy_growth_pct
FROM growth_report
WHERE NOT is_national AND yoy_rank = 1 AND yoy_growth_pct IS NOT NULL
