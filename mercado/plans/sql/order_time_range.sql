-- Latest and earliest purchase and the month boundaries between them.
SELECT max(order_purchase_timestamp) AS recent_purchase,
       min(order_purchase_timestamp) AS first_purchase,
       CAST((year(max(order_purchase_timestamp)) - year(min(order_purchase_timestamp))) * 12
            + month(max(order_purchase_timestamp)) - month(min(order_purchase_timestamp)) AS BIGINT)
         AS total_months_of_data
FROM shop_orders
