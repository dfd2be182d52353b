WITH arrivals AS (
    SELECT
        respondent AS region_code,
        try_strptime(period, '%Y-%m-%dT%H') AS hour_utc,
        CASE WHEN regexp_full_match(value, ' *[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|Infinity) *')
            THEN try_cast(ltrim(trim(value), '+') AS DOUBLE) END AS reading
    FROM ingest_raw
    WHERE type = 'D' AND regexp_full_match(period, '\d{4}-\d\d-\d\dT([01]\d|2[0-3])') AND period >= '0001'
)
SELECT DISTINCT
    region_code,
    hour_utc,
    CASE
        WHEN reading IS NULL THEN 'missing'
        WHEN reading <= 0 THEN 'non_positive'
        WHEN NOT isfinite(reading) OR reading > median_mwh * 3 THEN 'spike'
        WHEN reading < median_mwh * 0.2::DOUBLE THEN 'drop'
    END AS quality_flag,
    median_mwh
FROM arrivals
LEFT JOIN positive_median USING (region_code)
WHERE region_code IS NOT NULL AND hour_utc IS NOT NULL AND quality_flag IS NOT NULL
