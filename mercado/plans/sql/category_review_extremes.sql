-- Five categories with the highest and five with the lowest mean review score among those with 30+ reviews.
WITH oc AS (SELECT DISTINCT l.order_id, p.product_category_name AS category
            FROM order_lines l JOIN catalog_products p ON l.product_id = p.product_id
            WHERE p.product_category_name IS NOT NULL),
s AS (SELECT DISTINCT r.review_id, r.order_id, oc.category, r.review_score
      FROM (SELECT DISTINCT review_id, order_id, review_score FROM order_reviews) r JOIN oc ON r.order_id = oc.order_id),
per AS (SELECT category, count(*) AS n, sum(review_score) AS t FROM s GROUP BY 1 HAVING count(*) >= 30),
m AS (SELECT category, CAST(n AS BIGINT) AS reviews, sign(t) * ((200 * abs(t) + n) // (2 * n)) / 100::DOUBLE AS avg_score
      FROM per)
(SELECT *, 'Highest' AS tag FROM m ORDER BY avg_score DESC, category LIMIT 5)
UNION ALL
(SELECT *, 'Lowest' AS tag FROM m ORDER BY avg_score ASC, category LIMIT 5)
