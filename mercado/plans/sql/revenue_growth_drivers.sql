-- Change of item revenue from January-August 2017 to 2018 per category, in four parts.
WITH sold AS (
  SELECT DISTINCT l.order_id, l.order_item_id, l.product_id, l.price, year(o.order_purchase_timestamp) AS y
  FROM order_lines l JOIN shop_orders o USING (order_id)
  WHERE year(o.order_purchase_timestamp) IN (2017, 2018) AND month(o.order_purchase_timestamp) <= 8
), products AS (
  SELECT product_id, count(*) FILTER (y = 2017) AS q0, count(*) FILTER (y = 2018) AS q1,
         coalesce(sum(price) FILTER (y = 2017), 0)::DECIMAL(18, 2) AS r0,
         coalesce(sum(price) FILTER (y = 2018), 0)::DECIMAL(18, 2) AS r1
  FROM sold GROUP BY product_id
), parts AS (
  SELECT *, CASE WHEN q0 > 0 AND q1 > 0 THEN
      (sign(q1 - q0) * ((r0 * 200)::HUGEINT * abs(q1 - q0) + q0) // (2 * q0))::DECIMAL(18, 2) / 100 ELSE 0 END::DECIMAL(18, 2) AS v
  FROM products
)
SELECT p.product_category_name AS category, sum(r0) AS revenue_base, sum(r1) AS revenue, sum(v) AS volume_effect,
       sum(CASE WHEN q0 > 0 AND q1 > 0 THEN r1 - r0 - v ELSE 0 END) AS price_effect,
       sum(CASE WHEN q0 = 0 THEN r1 ELSE 0 END) AS new_products,
       sum(CASE WHEN q1 = 0 THEN -r0 ELSE 0 END) AS dropped_products
FROM parts LEFT JOIN catalog_products p USING (product_id) GROUP BY 1
