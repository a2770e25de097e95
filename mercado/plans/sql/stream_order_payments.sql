-- Every order of either table with its distinct payments and how it stands after a week.
WITH known AS (SELECT DISTINCT order_id, order_purchase_timestamp AS purchased_at FROM shop_orders),
payments AS (
  SELECT order_id, count(*) AS payments, sum(payment_value)::DECIMAL(38, 2) AS paid
  FROM (SELECT DISTINCT order_id, payment_sequential, payment_value FROM order_payments) GROUP BY 1
)
SELECT coalesce(k.order_id, p.order_id) AS order_id, purchased_at, coalesce(payments, 0) AS payments, coalesce(paid, 0) AS paid,
       CASE WHEN k.order_id IS NULL THEN 'unknown_order' WHEN payments > 0 THEN 'paid'
            WHEN purchased_at <= (SELECT max(purchased_at) FROM known) - INTERVAL 7 DAY THEN 'unpaid' ELSE 'waiting' END AS state
FROM known k FULL JOIN payments p ON k.order_id = p.order_id
