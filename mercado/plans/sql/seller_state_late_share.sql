-- Per cleaned seller state: delivered orders, late ones, the late share and mean days late.
WITH j AS (SELECT DISTINCT upper(trim(m.seller_state)) AS state, o.order_id,
                  o.order_delivered_customer_date AS d, o.order_estimated_delivery_date AS e
           FROM (SELECT DISTINCT order_id, seller_id FROM order_lines) l
           JOIN merchants m ON l.seller_id = m.seller_id
           JOIN (SELECT DISTINCT * FROM shop_orders) o ON l.order_id = o.order_id
           WHERE o.order_delivered_customer_date IS NOT NULL)
SELECT state, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(count(DISTINCT order_id) FILTER (WHERE d > e) AS BIGINT) AS late,
       count(DISTINCT order_id) FILTER (WHERE d > e) / count(DISTINCT order_id) AS late_share,
       avg(epoch(d) - epoch(e)) FILTER (WHERE d > e) / 86400 AS avg_days_late
FROM j GROUP BY 1 ORDER BY 1 NULLS FIRST
