-- Distinct orders and persons per hour of purchase time.
WITH o AS (SELECT DISTINCT order_id, customer_id, date_trunc('hour', order_purchase_timestamp) AS h
           FROM shop_orders WHERE order_purchase_timestamp IS NOT NULL)
SELECT h AS window_start, h + INTERVAL 1 HOUR AS window_end, CAST(count(DISTINCT o.order_id) AS BIGINT) AS orders,
       CAST(count(DISTINCT b.customer_unique_id) AS BIGINT) AS persons
FROM o LEFT JOIN buyers b ON o.customer_id = b.customer_id GROUP BY 1 ORDER BY 1
