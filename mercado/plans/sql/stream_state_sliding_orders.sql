-- Distinct orders per buyer state over seven-day windows starting at every midnight.
WITH o AS (SELECT DISTINCT o.order_id, b.customer_state, CAST(o.order_purchase_timestamp AS DATE) AS d
           FROM shop_orders o JOIN buyers b ON o.customer_id = b.customer_id
           WHERE o.order_purchase_timestamp IS NOT NULL),
w AS (SELECT order_id, customer_state, CAST(d - CAST(k AS INTEGER) AS TIMESTAMP) AS s
      FROM o, range(7) t(k))
SELECT customer_state, s AS window_start, s + INTERVAL 7 DAY AS window_end,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders
FROM w GROUP BY 1, 2 ORDER BY 1, 2
