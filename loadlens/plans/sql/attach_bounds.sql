SELECT
    *,
    (SELECT first_month FROM month_bounds) AS first_month,
    (SELECT last_month FROM month_bounds) AS last_month
FROM closed_months
