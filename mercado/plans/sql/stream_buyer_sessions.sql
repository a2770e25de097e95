-- Sessions per person: purchases less than thirty minutes apart belong together.
WITH o AS (SELECT DISTINCT o.order_id, b.customer_unique_id AS person, o.order_purchase_timestamp AS t
           FROM shop_orders o JOIN buyers b ON o.customer_id = b.customer_id
           WHERE o.order_purchase_timestamp IS NOT NULL),
flagged AS (SELECT *, CASE WHEN lag(t) OVER (PARTITION BY person ORDER BY t, order_id) IS NULL
                             OR t >= lag(t) OVER (PARTITION BY person ORDER BY t, order_id) + INTERVAL 30 MINUTE
                           THEN 1 ELSE 0 END AS starts FROM o),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY person ORDER BY t, order_id) AS s FROM flagged)
SELECT person AS customer_unique_id, min(t) AS session_start, max(t) + INTERVAL 30 MINUTE AS session_end,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders
FROM numbered GROUP BY person, s ORDER BY 1, 2
