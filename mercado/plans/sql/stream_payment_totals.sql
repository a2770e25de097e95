-- Payments, distinct orders, value and largest plan per payment type, each payment key once.
WITH p AS (SELECT DISTINCT * FROM order_payments)
SELECT payment_type, CAST(count(*) AS BIGINT) AS payments, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(sum(payment_value) AS DECIMAL(38, 2)) AS total_value, max(payment_installments) AS max_installments
FROM p GROUP BY 1 ORDER BY 1
