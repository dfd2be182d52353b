-- Raw rows with their hour and number parsed, each null where the text is not valid.
SELECT
    respondent AS region_code,
    respondent_name AS region_name,
    type,
    period,
    CASE WHEN regexp_full_match(period, '\d{4}-\d\d-\d\dT([01]\d|2[0-3])') AND period >= '0001'
        THEN try_strptime(period, '%Y-%m-%dT%H') END AS hour_utc,
    CASE WHEN regexp_full_match(value, ' *[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|Infinity) *')
        THEN try_cast(ltrim(trim(value), '+') AS DOUBLE) END AS demand_mwh,
    value AS demand_raw,
    value_units AS units,
    rescued_data,
    source_file,
    make_timestamp(epoch_us(ingested_at)) AS ingested_at
FROM raw_demand
