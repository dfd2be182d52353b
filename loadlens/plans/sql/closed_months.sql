SELECT * FROM monthly_rollup WHERE month_utc < DATE '2025-04-01'
