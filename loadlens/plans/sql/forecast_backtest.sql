SELECT * FROM forecast_scores
