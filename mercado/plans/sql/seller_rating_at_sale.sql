-- Each partner sale with its seller's reviews of earlier dates.
WITH sales AS (SELECT DISTINCT sale_id, seller_id, sold_at FROM partner_sales),
reviews AS (SELECT s.seller_id, r.review_creation_date::DATE AS day, r.review_score
            FROM partner_reviews r JOIN sales s USING (sale_id))
SELECT s.sale_id, s.seller_id, s.sold_at, count(r.review_score) AS reviews, avg(r.review_score) AS rating
FROM sales s LEFT JOIN reviews r ON r.seller_id = s.seller_id AND r.day < s.sold_at::DATE
GROUP BY 1, 2, 3
