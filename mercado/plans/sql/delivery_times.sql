-- Per delivered order row: dates, whole days taken, estimated and ahead of estimate, and a status.
WITH spans AS (
  SELECT order_id, order_purchase_timestamp AS p, order_estimated_delivery_date AS e,
         order_delivered_customer_date AS d
  FROM shop_orders WHERE order_delivered_customer_date IS NOT NULL),
days AS (
  SELECT order_id, p, e, d,
         CAST(trunc((epoch(d) - epoch(p)) / 86400) AS BIGINT) AS actual_time,
         CAST(trunc((epoch(e) - epoch(p)) / 86400) AS BIGINT) AS estimated_time,
         CAST(trunc((epoch(e) - epoch(d)) / 86400) AS BIGINT) AS diff
  FROM spans)
SELECT order_id, CAST(p AS DATE) AS purchase_date, CAST(e AS DATE) AS estimated_date,
       CAST(d AS DATE) AS delivered_date, actual_time, estimated_time,
       diff AS diff_estimated_delivery,
       CASE WHEN diff > 0 THEN 'Early Delivery' WHEN diff < 0 THEN 'Late Delivery' ELSE 'On Time' END
         AS delivery_status
FROM days
