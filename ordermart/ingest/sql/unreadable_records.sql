SELECT * EXCLUDE (fields) FROM parsed_records WHERE reason IS NOT NULL
