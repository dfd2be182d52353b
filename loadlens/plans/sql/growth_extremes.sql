SELECT
    side,
    row_number() OVER (
        PARTITION BY side ORDER BY if(side = 'fastest', yoy_rank, -yoy_rank), region_code, region_name NULLS LAST
    )::INT AS place,
    region_code, region_name, yoy_growth_pct, cagr_4y_pct
FROM (SELECT *, unnest(['fastest', 'slowest']) AS side FROM growth_report)
WHERE NOT is_national AND yoy_growth_pct IS NOT NULL
QUALIFY place <= 3
