-- Nearest-rank percentiles and mean of the paid total per order, overall and per first payment type.
WITH p AS (SELECT DISTINCT * FROM order_payments),
totals AS (SELECT order_id, sum(payment_value) AS v FROM p GROUP BY 1),
grouped AS (SELECT 'all' AS "group", v FROM totals
            UNION ALL
            SELECT f.payment_type, t.v FROM totals t
            JOIN (SELECT DISTINCT order_id, payment_type FROM p WHERE payment_sequential = 1) f
            ON t.order_id = f.order_id),
ranked AS (SELECT "group", v, row_number() OVER (PARTITION BY "group" ORDER BY v) AS r,
                  count(*) OVER (PARTITION BY "group") AS n FROM grouped)
SELECT "group", CAST(any_value(n) AS BIGINT) AS orders,
       CAST(max(v) FILTER (WHERE r = (n * 50 + 99) // 100) AS DECIMAL(38, 2)) AS p50,
       CAST(max(v) FILTER (WHERE r = (n * 90 + 99) // 100) AS DECIMAL(38, 2)) AS p90,
       CAST(max(v) FILTER (WHERE r = (n * 99 + 99) // 100) AS DECIMAL(38, 2)) AS p99,
       avg(CAST(v AS DOUBLE)) AS mean
FROM ranked GROUP BY 1 ORDER BY 1
