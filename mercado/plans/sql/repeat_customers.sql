-- Persons with two or more distinct orders: count, first and last purchase, paid total and states.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
po AS (SELECT b.customer_unique_id AS person, o.order_id, o.order_purchase_timestamp AS t, b.customer_state AS s
       FROM o JOIN buyers b ON o.customer_id = b.customer_id),
paid AS (SELECT order_id, sum(payment_value) AS v FROM (SELECT DISTINCT * FROM order_payments) GROUP BY 1),
person_paid AS (SELECT x.person, coalesce(sum(paid.v), 0) AS v
                FROM (SELECT DISTINCT person, order_id FROM po) x LEFT JOIN paid ON x.order_id = paid.order_id
                GROUP BY 1)
SELECT po.person AS customer_unique_id, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       min(t) AS first_purchase, max(t) AS last_purchase,
       CAST(any_value(pp.v) AS DECIMAL(38, 2)) AS paid, CAST(count(DISTINCT s) AS BIGINT) AS states
FROM po JOIN person_paid pp ON po.person = pp.person
GROUP BY po.person HAVING count(DISTINCT order_id) >= 2 ORDER BY 1
