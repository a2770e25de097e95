-- Versioned delivery addresses per person; a version starts where the address changes.
WITH po AS (SELECT DISTINCT b.customer_unique_id AS p, o.order_id, o.order_purchase_timestamp AS t,
                   b.customer_zip_code_prefix AS zip,
                   trim(regexp_replace(lower(strip_accents(b.customer_city)), '\s+', ' ', 'g')) AS city,
                   upper(trim(b.customer_state)) AS state
            FROM (SELECT DISTINCT * FROM shop_orders) o JOIN buyers b ON o.customer_id = b.customer_id
            WHERE o.order_purchase_timestamp IS NOT NULL),
f AS (SELECT *, CASE WHEN lag(zip) OVER w IS NULL AND lag(t) OVER w IS NULL THEN 1
                     WHEN (lag(zip) OVER w, lag(city) OVER w, lag(state) OVER w)
                          IS DISTINCT FROM (zip, city, state) THEN 1 ELSE 0 END AS s
      FROM po WINDOW w AS (PARTITION BY p ORDER BY t, order_id)),
v AS (SELECT *, sum(s) OVER (PARTITION BY p ORDER BY t, order_id) AS version FROM f),
g AS (SELECT p, version, any_value(zip) AS zip, any_value(city) AS city, any_value(state) AS state,
             min(t) AS valid_from, count(*) AS n FROM v GROUP BY p, version)
SELECT p AS customer_unique_id, CAST(version AS INTEGER) AS version, valid_from,
       lead(valid_from) OVER (PARTITION BY p ORDER BY version) AS valid_to, zip AS zip_code_prefix, city, state,
       CAST(n AS BIGINT) AS orders, lead(valid_from) OVER (PARTITION BY p ORDER BY version) IS NULL AS is_current
FROM g ORDER BY 1, 2
