-- Payment rows per number of installments; the ten most common values.
SELECT payment_installments, CAST(count(*) AS BIGINT) AS order_count
FROM order_payments GROUP BY 1
ORDER BY order_count DESC, payment_installments NULLS FIRST LIMIT 10
