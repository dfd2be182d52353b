SELECT min(month_utc) AS first_month, max(month_utc) AS last_month FROM closed_months
