SELECT source_file, rescued_data FROM raw_demand WHERE rescued_data NOTNULL ORDER BY ALL LIMIT 20
