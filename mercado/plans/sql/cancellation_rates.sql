-- Share of distinct orders canceled or unavailable per cleaned buyer state and purchase year.
WITH j AS (SELECT upper(trim(b.customer_state)) AS state, CAST(year(o.order_purchase_timestamp) AS INTEGER) AS year,
                  o.order_id, o.order_status
           FROM (SELECT DISTINCT * FROM shop_orders) o LEFT JOIN buyers b ON o.customer_id = b.customer_id)
SELECT state, year, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(count(DISTINCT order_id) FILTER (WHERE order_status = 'canceled') AS BIGINT) AS canceled,
       CAST(count(DISTINCT order_id) FILTER (WHERE order_status = 'unavailable') AS BIGINT) AS unavailable,
       (count(DISTINCT order_id) FILTER (WHERE order_status = 'canceled')
        + count(DISTINCT order_id) FILTER (WHERE order_status = 'unavailable')) / count(DISTINCT order_id)
         AS lost_share
FROM j GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
