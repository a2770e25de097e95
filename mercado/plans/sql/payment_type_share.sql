-- Rows and value per payment type and its percent of all payment value.
WITH per_type AS (
  SELECT payment_type, count(*) AS n, sum(payment_value) AS v FROM order_payments GROUP BY 1),
everything AS (SELECT CAST(sum(payment_value) * 100 AS HUGEINT) AS total FROM order_payments)
SELECT payment_type, CAST(n AS BIGINT) AS payments, CAST(v AS DECIMAL(38, 2)) AS total_value,
       CASE WHEN total <> 0 THEN
         sign(CAST(v * 100 AS HUGEINT)) * sign(total)
         * ((20000 * abs(CAST(v * 100 AS HUGEINT)) + abs(total)) // (2 * abs(total))) / 100::DOUBLE END
         AS value_share
FROM per_type, everything ORDER BY total_value DESC, payment_type NULLS FIRST
