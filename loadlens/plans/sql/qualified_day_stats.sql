SELECT count(*) AS qualified_days, max(day_utc) AS latest_day_utc FROM qualified_days
