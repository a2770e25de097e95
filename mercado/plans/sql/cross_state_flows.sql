-- Orders and mean whole delivery days for every seller state and buyer state pair.
WITH j AS (SELECT m.seller_state, b.customer_state, o.order_id,
                  CAST(trunc((epoch(o.order_delivered_customer_date) - epoch(o.order_purchase_timestamp)) / 86400)
                       AS BIGINT) AS days
           FROM (SELECT DISTINCT order_id, seller_id FROM order_lines) l
           JOIN merchants m ON l.seller_id = m.seller_id
           JOIN (SELECT DISTINCT * FROM shop_orders) o ON l.order_id = o.order_id
           JOIN buyers b ON o.customer_id = b.customer_id)
SELECT seller_state, customer_state, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       avg(days) AS avg_delivery_days
FROM j GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
