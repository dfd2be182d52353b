-- Ratios are cut to twelve places, so that the order of summation cannot break a true tie.
-- A rank is one more than the number of rows that grew faster; no growth at all counts as the slowest.
WITH ratios AS (
    SELECT *, coalesce(round(avg_load_last_12_mw / avg_load_prior_12_mw, 12), -1) AS ratio FROM growth_rates
)
SELECT
    * EXCLUDE (ratio),
    (SELECT count(*) + 1 FROM ratios WHERE is_national = own.is_national AND ratio > own.ratio)::INT AS yoy_rank
FROM ratios AS own
