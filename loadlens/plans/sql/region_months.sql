-- Closed months with a region's names merged.
SELECT region_code, month_utc, sum(energy_mwh) AS energy, sum(hours_ok) AS hours
FROM closed_months
GROUP BY ALL
