SELECT
    table_name,
    if(table_name IN ('hourly', 'coverage', 'daily'), 1, 2) AS built_in_run,
    row_count, regions, control_total
FROM table_totals
