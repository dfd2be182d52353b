SELECT
    region_code,
    region_name,
    sum(energy_mwh) FILTER (is_last) / sum(hours_ok) FILTER (is_last) AS avg_load_last_12_mw,
    sum(energy_mwh) FILTER (NOT is_last) / sum(hours_ok) FILTER (NOT is_last) AS avg_load_prior_12_mw,
    sum(energy_mwh) FILTER (in_first_12) / sum(hours_ok) FILTER (in_first_12) AS avg_load_first_12_mw,
    min(completeness) FILTER (is_last) AS worst_month_completeness_last_12
FROM (SELECT *, yoy_window = 'last_12' AS is_last FROM tag_periods)
GROUP BY 1, 2
