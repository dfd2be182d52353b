SELECT region_code, quality_flag, count(hour_utc) AS hours FROM clean_hourly GROUP BY ALL
