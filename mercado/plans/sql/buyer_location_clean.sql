-- One row per customer id with cleaned city and state, the zip's mean point and agreement flags.
WITH z AS (SELECT geolocation_zip_code_prefix AS zip, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng,
                  list(DISTINCT upper(trim(geolocation_state))) AS states FROM zip_locations GROUP BY 1)
SELECT b.customer_id, b.customer_unique_id, b.customer_zip_code_prefix,
       trim(regexp_replace(lower(strip_accents(b.customer_city)), '\s+', ' ', 'g')) AS city,
       upper(trim(b.customer_state)) AS state, z.zip IS NOT NULL AS zip_known, z.lat, z.lng,
       CASE WHEN z.zip IS NOT NULL THEN list_contains(z.states, upper(trim(b.customer_state))) END AS zip_state_match
FROM buyers b LEFT JOIN z ON b.customer_zip_code_prefix = z.zip
