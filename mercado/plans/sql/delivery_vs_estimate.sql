-- Mean whole days of estimated minus delivered per buyer state; the five states least ahead of the estimate.
WITH days AS (
  SELECT b.customer_state AS states,
         CAST(trunc((epoch(o.order_estimated_delivery_date) - epoch(o.order_delivered_customer_date)) / 86400)
              AS BIGINT) AS t
  FROM shop_orders o JOIN buyers b ON o.customer_id = b.customer_id
  WHERE o.order_delivered_customer_date IS NOT NULL),
per_state AS (SELECT states, sum(t) AS s, count(t) AS k FROM days GROUP BY states)
SELECT states, CASE WHEN k > 0 THEN sign(s) * ((200 * abs(s) + k) // (2 * k)) / 100::DOUBLE END
         AS avg_days_ahead_of_estimate
FROM per_state ORDER BY avg_days_ahead_of_estimate ASC NULLS FIRST, states LIMIT 5
