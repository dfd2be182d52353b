-- The kept day-ahead forecasts that are finite and positive.
SELECT region_code, hour_utc, demand_mwh AS forecast_mwh
FROM ranked_deliveries
WHERE type = 'DF' AND preference = 1 AND isfinite(demand_mwh) AND demand_mwh > 0
