SELECT geolocation_zip_code_prefix, count(geolocation_lat) AS present, count(*) - present AS missing
FROM ${geolocation_without_nan}
GROUP BY 1
