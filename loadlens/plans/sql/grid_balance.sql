WITH hours AS (
    SELECT whole.hour_utc, whole.demand_mwh AS total, count(part.region_code) AS regions,
        coalesce(sum(part.demand_mwh), 0) AS summed
    FROM usable_readings AS whole
    LEFT JOIN usable_readings AS part ON part.hour_utc = whole.hour_utc AND part.region_code != 'TOTAL'
    WHERE whole.region_code = 'TOTAL'
    GROUP BY 1, 2
)
SELECT
    hour_utc::DATE AS day_utc,
    count(*) AS hours_compared,
    min(regions) AS fewest_regions,
    max(regions) AS most_regions,
    mean(total) AS total_load_mw,
    mean(summed) AS regions_load_mw,
    regions_load_mw / total_load_mw AS regions_share
FROM hours
GROUP BY 1
