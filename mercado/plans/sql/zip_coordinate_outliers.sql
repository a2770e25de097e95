-- Distinct points more than 100 km from the separate medians of their zip's distinct points.
WITH pts AS (SELECT geolocation_zip_code_prefix AS z, geolocation_lat AS lat, geolocation_lng AS lng, count(*) AS n
             FROM zip_locations GROUP BY 1, 2, 3),
c AS (SELECT z, median(lat) AS clat, median(lng) AS clng FROM pts GROUP BY 1),
d AS (SELECT pts.*, c.clat, c.clng,
             2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(c.clat - pts.lat) / 2), 2)
               + cos(radians(pts.lat)) * cos(radians(c.clat)) * pow(sin(radians(c.clng - pts.lng) / 2), 2)))) AS km
      FROM pts JOIN c ON pts.z = c.z)
SELECT z AS geolocation_zip_code_prefix, lat AS geolocation_lat, lng AS geolocation_lng, clat AS center_lat,
       clng AS center_lng, km AS distance_km, CAST(n AS BIGINT) AS rows
FROM d WHERE km > 100 ORDER BY 1, 2, 3
