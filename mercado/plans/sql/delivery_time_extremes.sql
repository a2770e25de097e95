-- Five buyer states with the highest and five with the lowest mean whole days to delivery.
WITH days AS (
  SELECT b.customer_state AS states,
         CAST(trunc((epoch(o.order_delivered_customer_date) - epoch(o.order_purchase_timestamp)) / 86400)
              AS BIGINT) AS t
  FROM shop_orders o JOIN buyers b ON o.customer_id = b.customer_id
  WHERE o.order_delivered_customer_date IS NOT NULL),
per_state AS (SELECT states, sum(t) AS s, count(t) AS k FROM days GROUP BY states),
means AS (
  SELECT states, CASE WHEN k > 0 THEN sign(s) * ((200 * abs(s) + k) // (2 * k)) / 100::DOUBLE END
           AS avg_delivery_time
  FROM per_state),
both_lists AS (
  (SELECT states, avg_delivery_time, 'Highest' AS category FROM means
   ORDER BY avg_delivery_time DESC NULLS LAST, states LIMIT 5)
  UNION ALL
  (SELECT states, avg_delivery_time, 'Lowest' AS category FROM means
   ORDER BY avg_delivery_time ASC NULLS FIRST, states LIMIT 5))
SELECT * FROM both_lists ORDER BY category DESC, avg_delivery_time DESC NULLS LAST, states
