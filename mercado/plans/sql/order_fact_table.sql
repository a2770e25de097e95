-- One wide row per distinct order with buyer state, line, payment, review and delivery facts.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
l AS (SELECT order_id, count(*) AS n, sum(price) AS p, sum(freight_value) AS f
      FROM (SELECT DISTINCT * FROM order_lines) GROUP BY 1),
pay AS (SELECT order_id, sum(payment_value) AS v, count(*) AS n FROM (SELECT DISTINCT * FROM order_payments) GROUP BY 1),
r AS (SELECT order_id, avg(review_score) AS s FROM (SELECT DISTINCT * FROM order_reviews) GROUP BY 1)
SELECT o.order_id, o.order_status, b.customer_state,
       CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS purchase_month,
       CAST(coalesce(l.n, 0) AS BIGINT) AS item_count, CAST(l.p AS DECIMAL(38, 2)) AS items_price,
       CAST(l.f AS DECIMAL(38, 2)) AS items_freight, CAST(pay.v AS DECIMAL(38, 2)) AS payment_total,
       CAST(coalesce(pay.n, 0) AS BIGINT) AS payment_rows, r.s AS review_score,
       CAST(trunc((epoch(o.order_delivered_customer_date) - epoch(o.order_purchase_timestamp)) / 86400) AS BIGINT)
         AS delivery_days,
       CASE WHEN o.order_delivered_customer_date IS NOT NULL
            THEN o.order_delivered_customer_date > o.order_estimated_delivery_date END AS is_late
FROM o LEFT JOIN buyers b ON o.customer_id = b.customer_id LEFT JOIN l ON o.order_id = l.order_id
LEFT JOIN pay ON o.order_id = pay.order_id LEFT JOIN r ON o.order_id = r.order_id
