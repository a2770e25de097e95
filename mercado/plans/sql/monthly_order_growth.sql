-- Orders per calendar year-month, empty months as 0, growth on the month before.
WITH per_month AS (
  SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month, count(*) AS n
  FROM shop_orders WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1),
calendar AS (
  SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM per_month),
filled AS (SELECT c.month, coalesce(p.n, 0) AS n FROM calendar c LEFT JOIN per_month p ON c.month = p.month),
with_prev AS (SELECT *, lag(n) OVER (ORDER BY month) AS prev FROM filled)
SELECT month, CAST(n AS BIGINT) AS orders, CAST(prev AS BIGINT) AS prev_orders,
       CASE WHEN prev <> 0 THEN
         sign(n - prev) * ((20000 * abs(n - prev) + prev) // (2 * prev)) / 100::DOUBLE END AS growth
FROM with_prev ORDER BY month
