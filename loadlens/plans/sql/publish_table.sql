SELECT * REPLACE (make_timestamp(epoch_us(ingested_at)) AS ingested_at) FROM raw_demand
