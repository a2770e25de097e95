-- Per person: customer ids, distinct orders, zips and cleaned states, and whether they moved.
WITH ids AS (SELECT customer_unique_id, list_sort(list(DISTINCT customer_id)) AS customer_ids,
                    count(DISTINCT customer_zip_code_prefix) AS zips,
                    count(DISTINCT upper(trim(customer_state))) AS states FROM buyers GROUP BY 1),
ords AS (SELECT b.customer_unique_id, count(DISTINCT o.order_id) AS orders
         FROM (SELECT DISTINCT customer_unique_id, customer_id FROM buyers) b
         JOIN shop_orders o ON b.customer_id = o.customer_id GROUP BY 1)
SELECT ids.customer_unique_id, customer_ids, CAST(coalesce(ords.orders, 0) AS BIGINT) AS orders,
       CAST(zips AS BIGINT) AS zips, CAST(states AS BIGINT) AS states, states > 1 AS moved
FROM ids LEFT JOIN ords ON ids.customer_unique_id = ords.customer_unique_id ORDER BY 1
