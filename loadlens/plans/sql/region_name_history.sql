WITH spells AS (
    SELECT region_code, region_name, min(hour_utc) AS valid_from_utc, count(*) AS hours
    FROM (
        SELECT
            *,
            row_number() OVER (PARTITION BY region_code ORDER BY hour_utc)
                - row_number() OVER (PARTITION BY region_code, region_name ORDER BY hour_utc) AS run
        FROM clean_hourly
    )
    GROUP BY region_code, region_name, run
)
SELECT
    region_code,
    (row_number() OVER in_order)::INT AS name_no,
    region_name,
    valid_from_utc,
    lead(valid_from_utc) OVER in_order AS valid_to_utc,
    hours
FROM spells
WINDOW in_order AS (PARTITION BY region_code ORDER BY valid_from_utc)
