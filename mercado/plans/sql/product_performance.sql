-- Per product on the lines: lines, orders, sellers, revenue, price range and mean review score of its orders.
WITH l AS (SELECT DISTINCT * FROM order_lines),
r AS (SELECT DISTINCT * FROM order_reviews),
rev AS (SELECT x.product_id, avg(r.review_score) AS s
        FROM (SELECT DISTINCT product_id, order_id FROM l) x JOIN r ON x.order_id = r.order_id GROUP BY 1)
SELECT l.product_id, any_value(p.product_category_name) AS category, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(DISTINCT l.order_id) AS BIGINT) AS orders, CAST(count(DISTINCT l.seller_id) AS BIGINT) AS sellers,
       CAST(sum(l.price) AS DECIMAL(38, 2)) AS revenue, min(l.price) AS min_price, max(l.price) AS max_price,
       any_value(rev.s) AS avg_review
FROM l LEFT JOIN catalog_products p ON l.product_id = p.product_id LEFT JOIN rev ON l.product_id = rev.product_id
GROUP BY l.product_id ORDER BY 1
