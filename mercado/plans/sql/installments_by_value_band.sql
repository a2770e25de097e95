-- Installment habits per value band of distinct credit card payments.
WITH p AS (SELECT DISTINCT * FROM order_payments WHERE payment_type = 'credit_card'),
b AS (SELECT CASE WHEN payment_value < 50 THEN '<50' WHEN payment_value < 100 THEN '50-100'
                  WHEN payment_value < 200 THEN '100-200' WHEN payment_value < 500 THEN '200-500'
                  WHEN payment_value < 1000 THEN '500-1000' ELSE '>=1000' END AS band, * FROM p)
SELECT band, CAST(count(*) AS BIGINT) AS payments, avg(payment_installments) AS avg_installments,
       avg(CASE WHEN payment_installments >= 10 THEN 1 ELSE 0 END) AS long_share,
       CAST(sum(payment_value) AS DECIMAL(38, 2)) AS value
FROM b GROUP BY 1 ORDER BY 1
