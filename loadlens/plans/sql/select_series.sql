SELECT * EXCLUDE (type, rescued_data) REPLACE (make_timestamp(epoch_us(ingested_at)) AS ingested_at)
FROM raw_demand
WHERE type = 'D' AND period >= '2020-10-01T00'
