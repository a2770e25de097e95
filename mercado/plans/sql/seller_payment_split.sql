-- Payments split over each order's lines by price and freight, to the cent.
WITH paid AS (
  SELECT order_id, sum((payment_value * 100)::HUGEINT) AS paid
  FROM (SELECT DISTINCT order_id, payment_sequential, payment_value FROM order_payments) GROUP BY order_id
), sold AS (
  SELECT order_id, order_item_id, seller_id, (100 * (price + coalesce(freight_value, 0)))::HUGEINT AS goods
  FROM (SELECT DISTINCT order_id, order_item_id, seller_id, price, freight_value FROM order_lines)
), shares AS (
  SELECT s.*, coalesce(p.paid, 0) AS paid, sum(goods) OVER (PARTITION BY order_id) AS worth,
         count(*) OVER (PARTITION BY order_id) AS n,
         row_number() OVER (PARTITION BY order_id ORDER BY order_item_id) AS place
  FROM sold s LEFT JOIN paid p USING (order_id)
), parts AS (
  SELECT *, CASE WHEN worth = 0 THEN paid // n ELSE paid * goods // worth END AS part FROM shares
), whole AS (
  SELECT order_id, seller_id, 1 AS lines, goods,
         part + (place <= paid - sum(part) OVER (PARTITION BY order_id))::INT AS part FROM parts
  UNION ALL
  SELECT order_id, NULL, 0, 0, paid FROM paid WHERE order_id NOT IN (SELECT order_id FROM order_lines)
)
SELECT seller_id, date_trunc('month', o.order_purchase_timestamp)::DATE AS month, count(DISTINCT w.order_id) AS orders,
       sum(lines)::BIGINT AS lines, sum(goods)::DECIMAL(38, 2) / 100 AS goods, sum(part)::DECIMAL(38, 2) / 100 AS paid
FROM whole w LEFT JOIN (SELECT DISTINCT order_id, order_purchase_timestamp FROM shop_orders) o USING (order_id)
GROUP BY 1, 2
