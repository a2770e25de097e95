-- Distinct orders per number of installments.
SELECT payment_installments, CAST(count(DISTINCT order_id) AS BIGINT) AS order_count
FROM order_payments GROUP BY 1
ORDER BY order_count DESC, payment_installments NULLS FIRST
