SELECT region_code, hour_utc, demand_mwh AS actual_mwh, forecast_mwh, forecast_mwh - demand_mwh AS error_mwh
FROM dedupe_latest
JOIN usable_day_ahead USING (region_code, hour_utc)
WHERE isfinite(demand_mwh) AND demand_mwh > 0
