-- Payment value per state with each zip in the state held by most of its location records.
WITH zip_state AS (
  SELECT geolocation_zip_code_prefix AS zip, geolocation_state AS state, count(*) AS w
  FROM zip_locations WHERE geolocation_state IS NOT NULL GROUP BY 1, 2),
ranked AS (
  SELECT zip, state, row_number() OVER (PARTITION BY zip ORDER BY w DESC, state) AS r FROM zip_state),
joined AS (
  SELECT z.state AS states, p.order_id, p.payment_value AS v
  FROM order_payments p JOIN shop_orders o ON p.order_id = o.order_id
  JOIN buyers b ON o.customer_id = b.customer_id
  JOIN ranked z ON b.customer_zip_code_prefix = z.zip AND z.r = 1),
per_state AS (
  SELECT states, count(DISTINCT order_id) AS n, CAST(sum(v) * 100 AS HUGEINT) AS c, count(v) AS k
  FROM joined GROUP BY states)
SELECT states, CAST(n AS BIGINT) AS orders,
       CAST(sign(c) * ((2 * abs(c) + 100) // 200) AS DOUBLE) AS total_order_price,
       CASE WHEN k > 0 THEN CAST(sign(c) * ((2 * abs(c) + 100 * k) // (200 * k)) AS DOUBLE) END
         AS avg_order_price
FROM per_state ORDER BY total_order_price DESC, states
