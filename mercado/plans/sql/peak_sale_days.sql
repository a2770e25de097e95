-- The ten purchase dates with most distinct orders, their payment value and ratio to the median day.
WITH o AS (SELECT DISTINCT order_id, CAST(order_purchase_timestamp AS DATE) AS d
           FROM shop_orders WHERE order_purchase_timestamp IS NOT NULL),
paid AS (SELECT order_id, sum(payment_value) AS v FROM (SELECT DISTINCT * FROM order_payments) GROUP BY 1),
daily AS (SELECT d, count(*) AS n, coalesce(sum(paid.v), 0) AS v
          FROM o LEFT JOIN paid ON o.order_id = paid.order_id GROUP BY d),
med AS (SELECT median(n) AS m FROM daily)
SELECT CAST(row_number() OVER (ORDER BY n DESC, d) AS INTEGER) AS rank, d AS purchase_date,
       CAST(n AS BIGINT) AS orders, CAST(v AS DECIMAL(38, 2)) AS paid, n / m AS ratio_to_median
FROM daily, med ORDER BY n DESC, d LIMIT 10
