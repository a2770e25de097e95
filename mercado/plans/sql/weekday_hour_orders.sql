-- Distinct orders per ISO weekday and hour of purchase with their share.
WITH o AS (SELECT DISTINCT order_id, CAST(isodow(order_purchase_timestamp) AS INTEGER) AS weekday,
                  CAST(hour(order_purchase_timestamp) AS INTEGER) AS hour
           FROM shop_orders WHERE order_purchase_timestamp IS NOT NULL),
per AS (SELECT weekday, hour, count(DISTINCT order_id) AS n FROM o GROUP BY 1, 2),
tot AS (SELECT count(DISTINCT order_id) AS t FROM o)
SELECT weekday, hour, CAST(n AS BIGINT) AS orders, ((20000 * n + t) // (2 * t)) / 100::DOUBLE AS share
FROM per, tot ORDER BY weekday, hour
