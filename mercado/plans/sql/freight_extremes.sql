-- Five seller location states with the highest and five with the lowest mean freight.
WITH joined AS (
  SELECT g.geolocation_state AS states, l.freight_value AS v
  FROM order_lines l JOIN merchants m ON l.seller_id = m.seller_id
  JOIN zip_locations g ON m.seller_zip_code_prefix = g.geolocation_zip_code_prefix),
per_state AS (
  SELECT states, CAST(sum(v) * 100 AS HUGEINT) AS c, count(v) AS k FROM joined GROUP BY states),
means AS (
  SELECT states, CASE WHEN k > 0 THEN sign(c) * ((200 * abs(c) + 100 * k) // (200 * k)) / 100::DOUBLE END
           AS avg_freight_value
  FROM per_state)
(SELECT states, avg_freight_value, 'Highest' AS category FROM means
 ORDER BY avg_freight_value DESC NULLS LAST, states LIMIT 5)
UNION ALL
(SELECT states, avg_freight_value, 'Lowest' AS category FROM means
 ORDER BY avg_freight_value ASC NULLS FIRST, states LIMIT 5)
