SELECT method, count(*) AS regions_won FROM best_methods GROUP BY method
