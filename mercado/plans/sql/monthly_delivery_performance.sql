-- Per purchase month: delivered orders, late ones, the late share and mean whole days ahead of the estimate.
WITH o AS (SELECT DISTINCT * FROM shop_orders
           WHERE order_purchase_timestamp IS NOT NULL AND order_delivered_customer_date IS NOT NULL)
SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month,
       CAST(count(DISTINCT order_id) AS BIGINT) AS delivered_orders,
       CAST(count(DISTINCT order_id) FILTER (WHERE order_delivered_customer_date > order_estimated_delivery_date)
            AS BIGINT) AS late_orders,
       count(DISTINCT order_id) FILTER (WHERE order_delivered_customer_date > order_estimated_delivery_date)
         / count(DISTINCT order_id) AS late_share,
       avg(CAST(trunc((epoch(order_estimated_delivery_date) - epoch(order_delivered_customer_date)) / 86400)
                AS BIGINT)) AS avg_days_ahead
FROM o GROUP BY 1 ORDER BY 1
