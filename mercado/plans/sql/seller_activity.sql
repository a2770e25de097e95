-- Per seller: first and last sale month, active months, orders, and quiet in the last three months.
WITH j AS (SELECT l.seller_id, l.order_id, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS m
           FROM (SELECT DISTINCT * FROM order_lines) l JOIN (SELECT DISTINCT * FROM shop_orders) o
           ON l.order_id = o.order_id WHERE o.order_purchase_timestamp IS NOT NULL),
e AS (SELECT max(m) AS end_month FROM j)
SELECT seller_id, min(m) AS first_month, max(m) AS last_month,
       CAST(count(DISTINCT m) AS BIGINT) AS active_months, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       max(m) < any_value(end_month) - INTERVAL 2 MONTH AS quiet
FROM j, e GROUP BY seller_id ORDER BY seller_id
