-- The lines of data files that are not blank, with their content as JSON where it is an object.
SELECT
    *,
    row_number() OVER () AS record_id,
    if(json_type(try_cast(line AS JSON)) = 'OBJECT', try_cast(line AS JSON), NULL) AS record
FROM with_lineage
WHERE regexp_matches(line, '[^ \t]')
