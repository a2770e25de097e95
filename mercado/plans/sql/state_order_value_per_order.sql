-- Revenue per cleaned buyer state with the mean per distinct order.
WITH pay AS (SELECT DISTINCT * FROM order_payments),
order_value AS (SELECT order_id, sum(payment_value) AS v FROM pay GROUP BY order_id),
placed AS (SELECT DISTINCT * FROM shop_orders),
joined AS (
  SELECT upper(trim(b.customer_state)) AS state, o.order_id, ov.v
  FROM placed o JOIN order_value ov ON o.order_id = ov.order_id
  JOIN buyers b ON o.customer_id = b.customer_id),
per_state AS (SELECT state, count(order_id) AS n, CAST(sum(v) * 100 AS HUGEINT) AS c FROM joined GROUP BY state)
SELECT state, CAST(n AS BIGINT) AS orders,
       sign(c) * ((2 * abs(c) + 1) // 2) / 100::DOUBLE AS revenue,
       CASE WHEN n > 0 THEN sign(c) * ((2 * abs(c) + n) // (2 * n)) / 100::DOUBLE END AS avg_order_value
FROM per_state ORDER BY revenue DESC, state
