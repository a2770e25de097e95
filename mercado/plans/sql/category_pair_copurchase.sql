-- Orders holding items of two different categories, for every category pair.
WITH oc AS (SELECT DISTINCT l.order_id, p.product_category_name AS c
            FROM order_lines l JOIN catalog_products p ON l.product_id = p.product_id
            WHERE p.product_category_name IS NOT NULL),
tot AS (SELECT count(DISTINCT order_id) AS t FROM oc)
SELECT a.c AS category_a, b.c AS category_b, CAST(count(*) AS BIGINT) AS orders, count(*) / any_value(t) AS support
FROM oc a JOIN oc b ON a.order_id = b.order_id AND a.c < b.c, tot GROUP BY 1, 2 ORDER BY 1, 2
