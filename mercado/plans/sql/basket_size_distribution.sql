-- Orders by number of distinct items with their share of orders.
WITH sizes AS (SELECT order_id, count(DISTINCT order_item_id) AS items FROM order_lines GROUP BY 1),
per AS (SELECT items, count(*) AS n FROM sizes GROUP BY 1),
tot AS (SELECT count(*) AS t FROM sizes)
SELECT CAST(items AS BIGINT) AS items, CAST(n AS BIGINT) AS orders,
       ((20000 * n + t) // (2 * t)) / 100::DOUBLE AS share
FROM per, tot ORDER BY items
