-- Distinct orders per hour of purchase time, without rows that arrive more than
-- two days behind the latest purchase time before them.  Rows arrive in table order.
WITH arrived AS (SELECT order_id, order_purchase_timestamp AS t, row_number() OVER () AS n FROM shop_orders),
seen AS (SELECT order_id, t, max(t) OVER (ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
         FROM arrived)
SELECT date_trunc('hour', t) AS window_start, date_trunc('hour', t) + INTERVAL 1 HOUR AS window_end,
       count(DISTINCT order_id) AS orders
FROM seen WHERE t IS NOT NULL AND (latest IS NULL OR t >= latest - INTERVAL 2 DAY)
GROUP BY 1 ORDER BY 1
