-- The entries of all readable manifests, with their counts where these are JSON integers.
SELECT
    folder,
    entry.key AS region_code,
    if(json_type(entry.value, '$.rows') LIKE '%BIGINT', try_cast(entry.value ->> '$.rows' AS BIGINT), NULL)
        AS rows_fetched,
    if(json_type(entry.value, '$.api_total') LIKE '%BIGINT', try_cast(entry.value ->> '$.api_total' AS BIGINT), NULL)
        AS api_total
FROM (SELECT folder, try_cast(body AS JSON) -> '$.regions' AS regions FROM fetch_manifests),
    LATERAL json_each(regions) AS entry
WHERE json_type(regions) = 'OBJECT'
QUALIFY entry.id = max(entry.id) OVER (PARTITION BY folder, entry.key)
