SELECT load_number, n AS geolocation_id, fields[1]::INT AS geolocation_zip_code_prefix,
       fields[2]::DOUBLE AS geolocation_lat, fields[3]::DOUBLE AS geolocation_lng,
       fields[4] AS geolocation_city, fields[5] AS geolocation_state
FROM numbered_records
WHERE table_name = 'geolocation'
