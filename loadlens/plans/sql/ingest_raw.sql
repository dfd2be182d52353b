SELECT * FROM read_with_rescue
