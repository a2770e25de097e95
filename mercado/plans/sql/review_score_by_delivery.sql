-- Mean review score and low and five-star shares per delivery outcome.
WITH j AS (SELECT r.review_score AS s,
                  CASE WHEN o.order_delivered_customer_date IS NULL THEN 'not_delivered'
                       WHEN trunc((epoch(o.order_estimated_delivery_date) - epoch(o.order_delivered_customer_date)) / 86400) < 0 THEN 'late'
                       WHEN trunc((epoch(o.order_estimated_delivery_date) - epoch(o.order_delivered_customer_date)) / 86400) > 0 THEN 'early'
                       ELSE 'on_time' END AS outcome
           FROM (SELECT DISTINCT * FROM order_reviews) r JOIN (SELECT DISTINCT * FROM shop_orders) o
           ON r.order_id = o.order_id)
SELECT outcome, CAST(count(*) AS BIGINT) AS reviews, avg(s) AS avg_score,
       avg(CASE WHEN s IN (1, 2) THEN 1 ELSE 0 END) AS low_share, avg(CASE WHEN s = 5 THEN 1 ELSE 0 END) AS five_share
FROM j GROUP BY 1 ORDER BY 1
