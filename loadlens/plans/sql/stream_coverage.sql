SELECT
    region_code,
    first_hour_utc,
    last_hour_utc,
    hours_present,
    hours_expected - hours_present AS hours_missing,
    count(gap_start_utc) AS open_gaps,
    coalesce(max(gap.hours_missing), 0) AS longest_gap_hours
FROM coverage
LEFT JOIN missing_hour_gaps AS gap USING (region_code)
GROUP BY 1, 2, 3, 4, 5
