-- Orders per purchase date with running totals overall and within the year.
WITH per_day AS (
  SELECT CAST(order_purchase_timestamp AS DATE) AS purchase_date, count(*) AS n
  FROM shop_orders WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1)
SELECT purchase_date, CAST(n AS BIGINT) AS orders,
       CAST(sum(n) OVER (ORDER BY purchase_date) AS BIGINT) AS running_total,
       CAST(sum(n) OVER (PARTITION BY year(purchase_date) ORDER BY purchase_date) AS BIGINT) AS year_to_date
FROM per_day ORDER BY purchase_date
