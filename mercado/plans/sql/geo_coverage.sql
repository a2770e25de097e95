-- Distinct city names and states of the location records, as stored.
SELECT CAST(count(DISTINCT geolocation_city) AS BIGINT) AS no_of_cities,
       CAST(count(DISTINCT geolocation_state) AS BIGINT) AS no_of_state
FROM zip_locations
