-- Per location state of the seller zip, joining every location record: distinct orders, total and mean freight.
WITH joined AS (
  SELECT g.geolocation_state AS states, l.order_id, l.freight_value AS v
  FROM order_lines l JOIN merchants m ON l.seller_id = m.seller_id
  JOIN zip_locations g ON m.seller_zip_code_prefix = g.geolocation_zip_code_prefix),
per_state AS (
  SELECT states, count(DISTINCT order_id) AS n, CAST(sum(v) * 100 AS HUGEINT) AS c, count(v) AS k
  FROM joined GROUP BY states)
SELECT states, CAST(n AS BIGINT) AS no_of_orders,
       CAST(sign(c) * ((2 * abs(c) + 100) // 200) AS DOUBLE) AS total_freight_value,
       CASE WHEN k > 0 THEN CAST(sign(c) * ((2 * abs(c) + 100 * k) // (200 * k)) AS DOUBLE) END
         AS avg_freight_value
FROM per_state ORDER BY no_of_orders DESC, states LIMIT 10
