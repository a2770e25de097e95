-- Distinct location cities and states reached by the zips of buyers who ordered.
SELECT CAST(count(DISTINCT geolocation_city) AS BIGINT) AS no_of_cities,
       CAST(count(DISTINCT geolocation_state) AS BIGINT) AS no_of_state
FROM zip_locations
WHERE geolocation_zip_code_prefix IN (
  SELECT customer_zip_code_prefix FROM buyers
  WHERE customer_id IN (SELECT customer_id FROM shop_orders))
