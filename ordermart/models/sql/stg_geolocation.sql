SELECT geolocation_zip_code_prefix, geolocation_lat AS geolocation_latitude, geolocation_lng AS geolocation_longitude,
       trim(geolocation_city, ' ') AS geolocation_city, upper(trim(geolocation_state, ' ')) AS geolocation_state
FROM geolocation
