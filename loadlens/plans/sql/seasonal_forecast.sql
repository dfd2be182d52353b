SELECT * EXCLUDE (yesterday, ma7, scored) FROM predicted_days
