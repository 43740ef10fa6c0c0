WITH usable AS (
    SELECT lpad(geolocation_zip_code_prefix,
                greatest(length(geolocation_zip_code_prefix), 5)::INT, '0') AS zip_prefix,
           geolocation_lat AS lat, geolocation_lng AS lng,
           strip_accents(lower(trim(geolocation_city, ' '))) AS city,
           upper(trim(geolocation_state, ' ')) AS state
    FROM shop_geolocation
    WHERE zip_prefix IS NOT NULL AND lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180
      AND NOT isnan(lat + lng) AND NOT (lat = 0 AND lng = 0)
), voted AS (
    SELECT *, count(city) OVER (PARTITION BY zip_prefix, city) AS city_votes,
           count(state) OVER (PARTITION BY zip_prefix, state) AS state_votes
    FROM usable
)
SELECT zip_prefix, count(*) AS points, median(lat) AS lat, median(lng) AS lng,
       first(city ORDER BY city_votes DESC, city) AS city,
       first(state ORDER BY state_votes DESC, state) AS state
FROM voted
GROUP BY zip_prefix
