SELECT * FROM qualified_days ORDER BY day_utc DESC, region_code LIMIT 5
