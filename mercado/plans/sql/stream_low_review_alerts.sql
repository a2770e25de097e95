-- One alert per distinct low-scored review with the order's status, buyer state and sorted sellers.
WITH r AS (SELECT DISTINCT review_id, order_id, review_score, review_comment_message FROM order_reviews
           WHERE review_score IN (1, 2)),
o AS (SELECT DISTINCT order_id, customer_id, order_status FROM shop_orders),
s AS (SELECT order_id, list_sort(list(DISTINCT seller_id)) AS sellers FROM order_lines GROUP BY 1)
SELECT r.review_id, r.order_id, r.review_score, o.order_status, b.customer_state,
       coalesce(s.sellers, []::VARCHAR[]) AS sellers,
       coalesce(regexp_matches(r.review_comment_message, '\S'), false) AS has_message
FROM r LEFT JOIN o ON r.order_id = o.order_id LEFT JOIN buyers b ON o.customer_id = b.customer_id
LEFT JOIN s ON r.order_id = s.order_id
