WITH samples AS (
    SELECT geolocation_zip_code_prefix AS zip_code_prefix, geolocation_lat AS lat, geolocation_lng AS lng,
           lower(trim(geolocation_city, ' ')) AS town, upper(trim(geolocation_state, ' ')) AS region,
           count(town) OVER (PARTITION BY zip_code_prefix, town) AS town_votes,
           count(region) OVER (PARTITION BY zip_code_prefix, region) AS region_votes
    FROM geolocation
    WHERE zip_code_prefix IS NOT NULL AND abs(lat) <= 90 AND abs(lng) <= 180
)
SELECT zip_code_prefix, count() AS sample_count, median(lat) AS latitude, median(lng) AS longitude,
       first(town ORDER BY town_votes DESC, town) AS city, first(region ORDER BY region_votes DESC, region) AS state
FROM samples
GROUP BY ALL
