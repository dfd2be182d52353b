WITH RECURSIVE days AS (
    SELECT region_code, split_part(region_code, '-', 1) AS area, day_utc, avg_load_mw AS mw
    FROM evaluation_window
    WHERE region_code != 'TOTAL'
), linked AS (
    SELECT own.region_code, other.region_code AS neighbour
    FROM days AS own
    JOIN days AS other USING (area, day_utc)
    WHERE own.region_code != other.region_code
    GROUP BY 1, 2
    HAVING count(*) >= 14 AND min(own.mw) < max(own.mw) AND min(other.mw) < max(other.mw)
        AND corr(own.mw, other.mw) >= 0.8
), reached AS (
    SELECT region_code, region_code AS member FROM days
    UNION
    SELECT reached.region_code, neighbour FROM reached JOIN linked ON linked.region_code = member
)
SELECT
    region_code,
    (SELECT count(*) FROM linked WHERE linked.region_code = reached.region_code) AS links,
    min(member) AS group_code,
    count(*) AS group_size
FROM reached
GROUP BY region_code
