SELECT
    *,
    ['last_12', 'prior_12'][date_diff('month', month_utc, last_month) // 12 + 1] AS yoy_window,
    date_diff('month', first_month, month_utc) < 12 AS in_first_12
FROM attach_bounds
