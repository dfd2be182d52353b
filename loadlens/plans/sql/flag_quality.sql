SELECT
    *,
    CASE
        WHEN isfinite(demand_mwh) AND demand_mwh > 0 THEN
            CASE WHEN demand_mwh BETWEEN median_mwh * 0.2::DOUBLE AND median_mwh * 3 THEN 'ok'
                WHEN demand_mwh > median_mwh THEN 'spike' ELSE 'drop' END
        WHEN demand_mwh > 0 THEN 'spike'
        WHEN demand_mwh IS NOT NULL THEN 'non_positive'
        ELSE 'missing'
    END AS quality_flag
FROM attach_median
