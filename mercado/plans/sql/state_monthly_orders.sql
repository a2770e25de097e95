-- Orders per buyer state and pooled month with a running total and change on the previous row.
WITH per_state AS (
  SELECT b.customer_state AS state, CAST(month(o.order_purchase_timestamp) AS BIGINT) AS months,
         count(o.order_id) AS n
  FROM shop_orders o LEFT JOIN buyers b ON o.customer_id = b.customer_id GROUP BY 1, 2),
windowed AS (
  SELECT *, sum(n) OVER (PARTITION BY state ORDER BY months NULLS FIRST) AS running,
         lag(n) OVER (PARTITION BY state ORDER BY months NULLS FIRST) AS prev
  FROM per_state)
SELECT state, months, CAST(n AS BIGINT) AS total_orders, CAST(running AS BIGINT) AS no_of_orders,
       CASE WHEN prev <> 0 THEN
         sign(n - prev) * ((20000 * abs(n - prev) + prev) // (2 * prev)) / 100::DOUBLE END
         AS monthly_prcnt_change
FROM windowed ORDER BY state NULLS FIRST, months NULLS FIRST
