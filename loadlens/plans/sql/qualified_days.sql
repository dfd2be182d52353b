SELECT * FROM daily_rollup WHERE hours_ok >= 20
