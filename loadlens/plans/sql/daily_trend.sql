SELECT region_code, region_name, day_utc, avg_load_mw
FROM daily_rollup
WHERE region_code = 'TOTAL' OR region_code LIKE 'ALD-%'
