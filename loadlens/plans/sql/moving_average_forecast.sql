SELECT * EXCLUDE (yesterday, last_week, scored) FROM predicted_days
