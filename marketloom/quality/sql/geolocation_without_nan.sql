SELECT * REPLACE (if(isnan(geolocation_lat), NULL, geolocation_lat) AS geolocation_lat,
                  if(isnan(geolocation_lng), NULL, geolocation_lng) AS geolocation_lng)
FROM shop_geolocation
