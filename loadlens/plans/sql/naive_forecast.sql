SELECT * EXCLUDE (last_week, ma7, scored) FROM predicted_days
