-- Raw city spellings sharing a letters-only accent-free lower-case key within a state.
WITH k AS (SELECT upper(trim(geolocation_state)) AS state,
                  regexp_replace(lower(strip_accents(geolocation_city)), '[^\p{L}]', '', 'g') AS key_city,
                  geolocation_city AS spelling, geolocation_zip_code_prefix AS zip FROM zip_locations),
per AS (SELECT state, key_city, spelling, count(*) AS n FROM k GROUP BY 1, 2, 3),
top AS (SELECT state, key_city, spelling,
               row_number() OVER (PARTITION BY state, key_city ORDER BY n DESC, spelling) AS r FROM per)
SELECT per.state, per.key_city, list_sort(list(per.spelling)) AS spellings, CAST(sum(per.n) AS BIGINT) AS rows,
       CAST((SELECT count(DISTINCT zip) FROM k WHERE k.state IS NOT DISTINCT FROM per.state
              AND k.key_city IS NOT DISTINCT FROM per.key_city) AS BIGINT) AS zips,
       any_value(top.spelling) AS top_spelling
FROM per JOIN top ON per.state IS NOT DISTINCT FROM top.state AND per.key_city IS NOT DISTINCT FROM top.key_city
     AND top.r = 1
GROUP BY per.state, per.key_city HAVING count(*) >= 2 ORDER BY 1, 2
