-- Persons without a purchase in the last year, with their rows in every table.
WITH activity AS (
  SELECT customer_unique_id AS p, order_purchase_timestamp AS t FROM shop_orders JOIN buyers USING (customer_id)
  UNION ALL SELECT customer_unique_id, sold_at FROM partner_sales
), persons AS (
  SELECT p, max(t) AS last_active FROM activity GROUP BY p
  HAVING max(t) < (SELECT max(t) FROM activity) - INTERVAL (365 * 24) HOUR
), customers AS (SELECT DISTINCT p, customer_id FROM persons JOIN buyers ON customer_unique_id = p),
orders AS (SELECT DISTINCT p, order_id FROM customers JOIN shop_orders USING (customer_id)),
sales AS (SELECT DISTINCT p, sale_id FROM persons JOIN partner_sales ON customer_unique_id = p)
SELECT p AS customer_unique_id, last_active,
  (SELECT count(*) FROM buyers WHERE customer_unique_id = p) AS buyers,
  (SELECT count(*) FROM shop_orders o JOIN customers c USING (customer_id) WHERE c.p = persons.p) AS shop_orders,
  (SELECT count(*) FROM order_payments JOIN orders o USING (order_id) WHERE o.p = persons.p) AS order_payments,
  (SELECT count(*) FROM order_lines JOIN orders o USING (order_id) WHERE o.p = persons.p) AS order_lines,
  (SELECT count(*) FROM order_reviews JOIN orders o USING (order_id) WHERE o.p = persons.p) AS order_reviews,
  (SELECT count(*) FROM partner_sales WHERE customer_unique_id = p) AS partner_sales,
  (SELECT count(*) FROM partner_reviews JOIN sales s USING (sale_id) WHERE s.p = persons.p) AS partner_reviews
FROM persons
