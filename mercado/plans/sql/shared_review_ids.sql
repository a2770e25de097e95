-- Review ids on two or more orders, their orders, persons, and whether it is one known person.
WITH pairs AS (SELECT DISTINCT review_id, order_id FROM order_reviews),
shared AS (SELECT review_id FROM pairs GROUP BY 1 HAVING count(*) >= 2),
persons AS (SELECT DISTINCT o.order_id, b.customer_unique_id
            FROM (SELECT DISTINCT order_id, customer_id FROM shop_orders) o
            JOIN buyers b ON o.customer_id = b.customer_id),
per_order AS (SELECT p.review_id, p.order_id, count(pe.customer_unique_id) AS known
              FROM pairs p JOIN shared s ON p.review_id = s.review_id
              LEFT JOIN persons pe ON p.order_id = pe.order_id GROUP BY 1, 2)
SELECT po.review_id, CAST(count(DISTINCT po.order_id) AS BIGINT) AS orders,
       list_sort(list(DISTINCT po.order_id)) AS order_ids,
       CAST((SELECT count(DISTINCT pe.customer_unique_id) FROM pairs p2 JOIN persons pe ON p2.order_id = pe.order_id
             WHERE p2.review_id = po.review_id) AS BIGINT) AS persons,
       (SELECT count(DISTINCT pe.customer_unique_id) FROM pairs p2 JOIN persons pe ON p2.order_id = pe.order_id
        WHERE p2.review_id = po.review_id) = 1 AND min(po.known) > 0 AS same_person
FROM per_order po GROUP BY po.review_id ORDER BY 1
