-- One row per seller: cleaned city, junk flag, the zip's most common cleaned city and the city to use.
WITH g AS (SELECT geolocation_zip_code_prefix AS zip,
                  trim(regexp_replace(lower(strip_accents(geolocation_city)), '\s+', ' ', 'g')) AS c
           FROM zip_locations),
top AS (SELECT zip, c, row_number() OVER (PARTITION BY zip ORDER BY count(*) DESC, c) AS r
        FROM g WHERE c IS NOT NULL GROUP BY zip, c),
m AS (SELECT seller_id, seller_zip_code_prefix AS zip,
             trim(regexp_replace(trim(regexp_replace(lower(strip_accents(seller_city)), '\s+', ' ', 'g')),
                                 '[/,].*$', '')) AS city_clean FROM merchants),
j AS (SELECT m.*, top.c AS zip_city,
             (m.city_clean = '' OR regexp_matches(m.city_clean, '[0-9@]')) AS junk
      FROM m LEFT JOIN top ON m.zip = top.zip AND top.r = 1)
SELECT seller_id, city_clean, junk, zip_city, CASE WHEN junk THEN zip_city ELSE city_clean END AS city_final,
       city_clean = zip_city AS agrees
FROM j ORDER BY seller_id
