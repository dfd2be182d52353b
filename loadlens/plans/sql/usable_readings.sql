SELECT * FROM clean_hourly WHERE quality_flag = 'ok'
