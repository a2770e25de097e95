-- Orders per hour band of the purchase time and the band's percent of all orders.
WITH banded AS (
  SELECT order_id,
         CASE WHEN hour(order_purchase_timestamp) BETWEEN 0 AND 6 THEN 'dawn'
              WHEN hour(order_purchase_timestamp) BETWEEN 7 AND 12 THEN 'morning'
              WHEN hour(order_purchase_timestamp) BETWEEN 13 AND 18 THEN 'afternoon'
              ELSE 'night' END AS time_of_the_day
  FROM shop_orders),
per_band AS (SELECT time_of_the_day, count(order_id) AS n FROM banded GROUP BY 1),
everything AS (SELECT count(order_id) AS total FROM shop_orders)
SELECT CAST(n AS BIGINT) AS total_orders, time_of_the_day,
       CASE WHEN total <> 0 THEN ((20000 * n + total) // (2 * total)) / 100::DOUBLE END
         AS percentage_contribution
FROM per_band, everything ORDER BY total_orders DESC, time_of_the_day
