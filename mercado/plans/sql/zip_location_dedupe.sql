-- One row per zip prefix: most common cleaned city and state, mean point, records and states.
WITH g AS (SELECT geolocation_zip_code_prefix AS z,
                  trim(regexp_replace(lower(strip_accents(geolocation_city)), '\s+', ' ', 'g')) AS city,
                  geolocation_state AS state, geolocation_lat AS lat, geolocation_lng AS lng FROM zip_locations),
c AS (SELECT z, city, row_number() OVER (PARTITION BY z ORDER BY count(*) DESC, city) AS r
      FROM g WHERE city IS NOT NULL GROUP BY z, city),
s AS (SELECT z, state, row_number() OVER (PARTITION BY z ORDER BY count(*) DESC, state) AS r
      FROM g WHERE state IS NOT NULL GROUP BY z, state)
SELECT g.z AS zip_code_prefix, any_value(c.city) AS city, any_value(s.state) AS state, avg(g.lat) AS lat,
       avg(g.lng) AS lng, CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT g.state) AS BIGINT) AS states
FROM g LEFT JOIN c ON g.z = c.z AND c.r = 1 LEFT JOIN s ON g.z = s.z AND s.r = 1
GROUP BY g.z ORDER BY 1
