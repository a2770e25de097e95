-- Per purchase date: distinct orders and persons, items, item revenue and payment value.
WITH o AS (SELECT DISTINCT * FROM shop_orders WHERE order_purchase_timestamp IS NOT NULL),
l AS (SELECT DISTINCT * FROM order_lines),
p AS (SELECT DISTINCT * FROM order_payments),
per_date AS (SELECT CAST(order_purchase_timestamp AS DATE) AS d, order_id, customer_id FROM o)
SELECT d AS purchase_date,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST((SELECT count(DISTINCT b.customer_unique_id) FROM per_date x JOIN buyers b
             ON x.customer_id = b.customer_id WHERE x.d = per_date.d) AS BIGINT) AS persons,
       CAST((SELECT count(*) FROM l WHERE l.order_id IN
             (SELECT order_id FROM per_date y WHERE y.d = per_date.d)) AS BIGINT) AS items,
       CAST(coalesce((SELECT sum(price) FROM l WHERE l.order_id IN
             (SELECT order_id FROM per_date y WHERE y.d = per_date.d)), 0) AS DECIMAL(38, 2)) AS item_revenue,
       CAST(coalesce((SELECT sum(payment_value) FROM p WHERE p.order_id IN
             (SELECT order_id FROM per_date y WHERE y.d = per_date.d)), 0) AS DECIMAL(38, 2)) AS paid
FROM per_date GROUP BY d ORDER BY d
