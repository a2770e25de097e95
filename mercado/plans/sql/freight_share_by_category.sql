-- Freight as a share of price plus freight per category.
WITH j AS (SELECT p.product_category_name AS category, l.price, l.freight_value
           FROM (SELECT DISTINCT * FROM order_lines) l LEFT JOIN catalog_products p ON l.product_id = p.product_id
           WHERE l.freight_value IS NOT NULL),
per AS (SELECT category, count(*) AS n, sum(price) AS pt, sum(freight_value) AS ft FROM j GROUP BY 1)
SELECT category, CAST(n AS BIGINT) AS lines, CAST(pt AS DECIMAL(38, 2)) AS price_total,
       CAST(ft AS DECIMAL(38, 2)) AS freight_total,
       CASE WHEN pt + ft <> 0 THEN CAST(ft AS DOUBLE) / CAST(pt + ft AS DOUBLE) END AS freight_share
FROM per ORDER BY freight_share DESC NULLS LAST, category NULLS FIRST
