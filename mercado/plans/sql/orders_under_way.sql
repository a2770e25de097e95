-- Every order on every day that it is under way.
WITH known AS (
  SELECT DISTINCT order_id, customer_id, order_purchase_timestamp::DATE AS bought,
         order_delivered_customer_date::DATE AS delivered, order_estimated_delivery_date::DATE AS due
  FROM shop_orders
  WHERE order_purchase_timestamp IS NOT NULL AND order_status NOT IN ('canceled', 'unavailable')
), placed AS (
  SELECT k.*, upper(trim(b.customer_state)) AS state FROM known k LEFT JOIN buyers b USING (customer_id)
), days AS (
  SELECT state, day::DATE AS day FROM (SELECT DISTINCT state FROM placed),
    (SELECT unnest(generate_series(min(bought), max(bought), INTERVAL 1 DAY)) AS day FROM placed)
)
SELECT d.state, d.day, count(p.order_id) AS orders, count(p.order_id) FILTER (p.due < d.day) AS overdue
FROM days d LEFT JOIN placed p ON p.state IS NOT DISTINCT FROM d.state
  AND p.bought <= d.day AND (p.delivered IS NULL OR p.delivered > d.day)
GROUP BY 1, 2
