-- Per location state of the buyer zip, joining every location record: distinct orders, total and mean payment.
WITH joined AS (
  SELECT g.geolocation_state AS states, p.order_id, p.payment_value AS v
  FROM order_payments p JOIN shop_orders o ON p.order_id = o.order_id
  JOIN buyers b ON o.customer_id = b.customer_id
  JOIN zip_locations g ON b.customer_zip_code_prefix = g.geolocation_zip_code_prefix),
per_state AS (
  SELECT states, count(DISTINCT order_id) AS n, CAST(sum(v) * 100 AS HUGEINT) AS c, count(v) AS k
  FROM joined GROUP BY states)
SELECT states, CAST(n AS BIGINT) AS orders,
       CAST(sign(c) * ((2 * abs(c) + 100) // 200) AS DOUBLE) AS total_order_price,
       CASE WHEN k > 0 THEN CAST(sign(c) * ((2 * abs(c) + 100 * k) // (200 * k)) AS DOUBLE) END
         AS avg_order_price
FROM per_state ORDER BY total_order_price DESC, states LIMIT 10
