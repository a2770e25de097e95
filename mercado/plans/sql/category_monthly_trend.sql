-- Item revenue per category and every calendar month of the data, with change on the previous month.
WITH j AS (SELECT p.product_category_name AS category,
                  CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month, l.price
           FROM (SELECT DISTINCT * FROM order_lines) l
           JOIN (SELECT DISTINCT * FROM shop_orders) o ON l.order_id = o.order_id
           LEFT JOIN catalog_products p ON l.product_id = p.product_id
           WHERE o.order_purchase_timestamp IS NOT NULL),
per AS (SELECT category, month, count(*) AS items, sum(price) AS revenue FROM j GROUP BY 1, 2),
months AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM j),
grid AS (SELECT c.category, m.month FROM (SELECT DISTINCT category FROM per) c, months m),
filled AS (SELECT g.category, g.month, coalesce(per.items, 0) AS items, coalesce(per.revenue, 0) AS revenue
           FROM grid g LEFT JOIN per ON g.category IS NOT DISTINCT FROM per.category AND g.month = per.month),
w AS (SELECT *, lag(revenue) OVER (PARTITION BY category ORDER BY month) AS prev FROM filled)
SELECT category, month, CAST(items AS BIGINT) AS items, CAST(revenue AS DECIMAL(38, 2)) AS revenue,
       CAST(prev AS DECIMAL(38, 2)) AS prev_revenue,
       CASE WHEN prev <> 0 THEN sign(CAST((revenue - prev) * 100 AS HUGEINT))
         * ((20000 * abs(CAST((revenue - prev) * 100 AS HUGEINT)) + abs(CAST(prev * 100 AS HUGEINT)))
            // (2 * abs(CAST(prev * 100 AS HUGEINT)))) * sign(prev) / 100::DOUBLE END AS growth
FROM w ORDER BY category NULLS FIRST, month
