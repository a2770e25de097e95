-- Per cleaned buyer state: reviews, mean score and the low and five-star shares.
WITH r AS (SELECT DISTINCT review_id, order_id, review_score FROM order_reviews),
o AS (SELECT DISTINCT order_id, customer_id FROM shop_orders),
j AS (SELECT upper(trim(b.customer_state)) AS state, r.review_score AS s
      FROM r JOIN o ON r.order_id = o.order_id JOIN buyers b ON o.customer_id = b.customer_id)
SELECT state, CAST(count(*) AS BIGINT) AS reviews, avg(s) AS avg_score,
       avg(CASE WHEN s IN (1, 2) THEN 1 ELSE 0 END) AS low_share,
       avg(CASE WHEN s = 5 THEN 1 ELSE 0 END) AS five_share
FROM j GROUP BY 1 ORDER BY 1
