-- Orders per calendar month pooled over years, with growth on the previous present month.
WITH per_month AS (
  SELECT CAST(month(order_purchase_timestamp) AS BIGINT) AS month_num,
         strftime(order_purchase_timestamp, '%B') AS month_name, count(order_id) AS n
  FROM shop_orders GROUP BY 1, 2),
with_prev AS (SELECT *, lag(n) OVER (ORDER BY month_num NULLS FIRST) AS prev FROM per_month)
SELECT month_num, month_name, CAST(n AS BIGINT) AS total_orders,
       CAST(prev AS BIGINT) AS prev_month_order_count,
       CASE WHEN prev <> 0 THEN
         sign(n - prev) * ((20000 * abs(n - prev) + prev) // (2 * prev)) / 100::DOUBLE END AS growth_rate
FROM with_prev ORDER BY month_num NULLS FIRST
