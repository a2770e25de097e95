-- Items, orders, revenue, mean price and revenue share per product category.
WITH l AS (SELECT DISTINCT * FROM order_lines),
j AS (SELECT p.product_category_name AS category, l.order_id, l.price
      FROM l LEFT JOIN catalog_products p ON l.product_id = p.product_id),
per AS (SELECT category, count(*) AS items, count(DISTINCT order_id) AS orders,
               sum(price) AS revenue, CAST(sum(price) * 100 AS HUGEINT) AS c FROM j GROUP BY 1),
tot AS (SELECT CAST(sum(price) * 100 AS HUGEINT) AS t FROM l)
SELECT category, CAST(items AS BIGINT) AS items, CAST(orders AS BIGINT) AS orders,
       CAST(revenue AS DECIMAL(38, 2)) AS revenue,
       sign(c) * ((200 * abs(c) + 100 * items) // (200 * items)) / 100::DOUBLE AS avg_price,
       CASE WHEN t <> 0 THEN sign(c) * ((20000 * abs(c) + t) // (2 * t)) / 100::DOUBLE END AS revenue_share
FROM per, tot ORDER BY revenue DESC, category NULLS FIRST
