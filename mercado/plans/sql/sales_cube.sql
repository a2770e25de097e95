-- Items, revenue, distinct orders and persons for all combinations and subtotals.
WITH sold AS (
  SELECT DISTINCT l.order_id, l.order_item_id, l.price, b.customer_unique_id AS person,
         date_trunc('month', o.order_purchase_timestamp)::DATE AS month,
         upper(trim(b.customer_state)) AS state, p.product_category_name AS category
  FROM order_lines l JOIN shop_orders o USING (order_id)
  LEFT JOIN buyers b USING (customer_id) LEFT JOIN catalog_products p USING (product_id)
)
SELECT month, state, category, grouping(month) = 1 AS all_months, grouping(state) = 1 AS all_states,
       grouping(category) = 1 AS all_categories, count(*) AS items, sum(price)::DECIMAL(38, 2) AS revenue,
       count(DISTINCT order_id) AS orders, count(DISTINCT person) AS persons
FROM sold GROUP BY CUBE (month, state, category)
