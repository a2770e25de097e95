-- Orders per listed year; growth divided by the current year, rounded half away from zero.
WITH per_year AS (
  SELECT CAST(year(order_purchase_timestamp) AS BIGINT) AS years, count(order_id) AS n
  FROM shop_orders WHERE year(order_purchase_timestamp) IN (2016, 2017, 2018) GROUP BY 1),
with_prev AS (SELECT years, n, lag(n) OVER (ORDER BY years) AS prev FROM per_year)
SELECT years, CAST(n AS BIGINT) AS total_orders, CAST(prev AS BIGINT) AS prev_year_orders,
       CASE WHEN prev IS NOT NULL AND n <> 0 THEN
         sign(n - prev) * ((20000 * abs(n - prev) + n) // (2 * n)) / 100::DOUBLE END
         AS year_on_year_order_volume_growth
FROM with_prev ORDER BY years
