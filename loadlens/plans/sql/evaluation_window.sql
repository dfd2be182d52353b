SELECT * EXCLUDE (peak_load_mw, scored) FROM predicted_days WHERE scored
