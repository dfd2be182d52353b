SELECT region_code, region_name, day_utc, method, avg_load_mw AS actual_mw, prediction_mw
FROM evaluation_window
UNPIVOT (prediction_mw FOR method IN (yesterday, last_week, ma7))
