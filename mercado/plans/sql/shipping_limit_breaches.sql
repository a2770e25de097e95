-- Per seller: lines handed to the carrier, those after their shipping limit, and the share.
WITH j AS (SELECT l.seller_id, l.shipping_limit_date AS lim, o.order_delivered_carrier_date AS c
           FROM (SELECT DISTINCT * FROM order_lines) l JOIN (SELECT DISTINCT * FROM shop_orders) o
           ON l.order_id = o.order_id WHERE o.order_delivered_carrier_date IS NOT NULL)
SELECT seller_id, CAST(count(*) AS BIGINT) AS checked, CAST(count(*) FILTER (WHERE c > lim) AS BIGINT) AS breaches,
       count(*) FILTER (WHERE c > lim) / count(*) AS breach_share
FROM j GROUP BY 1 ORDER BY breaches DESC, seller_id
