-- The ten sellers with most item revenue per purchase month and their share of the month.
WITH j AS (SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month, l.seller_id, l.price
           FROM (SELECT DISTINCT * FROM order_lines) l JOIN (SELECT DISTINCT * FROM shop_orders) o
           ON l.order_id = o.order_id WHERE o.order_purchase_timestamp IS NOT NULL),
per AS (SELECT month, seller_id, sum(price) AS revenue FROM j GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY revenue DESC, seller_id) AS r,
                  sum(revenue) OVER (PARTITION BY month) AS total FROM per)
SELECT month, CAST(r AS BIGINT) AS rank, seller_id, CAST(revenue AS DECIMAL(38, 2)) AS revenue,
       sign(revenue) * ((20000 * abs(CAST(revenue * 100 AS HUGEINT)) + CAST(total * 100 AS HUGEINT))
         // (2 * CAST(total * 100 AS HUGEINT))) / 100::DOUBLE AS share
FROM ranked WHERE r <= 10 ORDER BY month, rank
