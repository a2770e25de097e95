-- Distinct orders per purchase month and status with the status's share of the month.
WITH o AS (SELECT DISTINCT order_id, order_status,
                  CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month
           FROM shop_orders WHERE order_purchase_timestamp IS NOT NULL),
per AS (SELECT month, order_status, count(DISTINCT order_id) AS n FROM o GROUP BY 1, 2),
tot AS (SELECT month, count(DISTINCT order_id) AS t FROM o GROUP BY 1)
SELECT per.month, order_status, CAST(n AS BIGINT) AS orders,
       ((20000 * n + t) // (2 * t)) / 100::DOUBLE AS share
FROM per JOIN tot ON per.month = tot.month ORDER BY per.month, order_status NULLS FIRST
