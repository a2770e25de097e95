-- Joined payment rows per payment type and pooled month with the previous present month's count; first 20 rows.
WITH per_month AS (
  SELECT p.payment_type, CAST(month(o.order_purchase_timestamp) AS BIGINT) AS months, count(*) AS n
  FROM order_payments p JOIN shop_orders o ON p.order_id = o.order_id GROUP BY 1, 2)
SELECT payment_type, months, CAST(n AS BIGINT) AS total_orders,
       CAST(lag(n) OVER (PARTITION BY payment_type ORDER BY months NULLS FIRST) AS BIGINT)
         AS prev_month_order_count
FROM per_month ORDER BY payment_type NULLS FIRST, months NULLS FIRST LIMIT 20
