-- Per buyer state, mean approval hours, carrier days and last-mile days of delivered orders.
WITH o AS (SELECT DISTINCT * FROM shop_orders
           WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL)
SELECT b.customer_state, CAST(count(DISTINCT o.order_id) AS BIGINT) AS orders,
       avg(epoch(o.order_approved_at) - epoch(o.order_purchase_timestamp)) / 3600 AS approval_hours,
       avg(epoch(o.order_delivered_carrier_date) - epoch(o.order_approved_at)) / 86400 AS carrier_days,
       avg(epoch(o.order_delivered_customer_date) - epoch(o.order_delivered_carrier_date)) / 86400
         AS last_mile_days
FROM o JOIN buyers b ON o.customer_id = b.customer_id
GROUP BY 1 ORDER BY 1 NULLS FIRST
