-- Distinct orders failing each lifecycle timestamp rule and their share of all order ids.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
rep AS (SELECT order_id FROM o GROUP BY 1 HAVING count(*) > 1),
fails AS (
  SELECT 'purchase_missing' AS rule, order_id FROM o WHERE order_purchase_timestamp IS NULL
  UNION ALL SELECT 'approved_before_purchase', order_id FROM o WHERE order_approved_at < order_purchase_timestamp
  UNION ALL SELECT 'carrier_before_approved', order_id FROM o WHERE order_delivered_carrier_date < order_approved_at
  UNION ALL SELECT 'delivered_before_purchase', order_id FROM o WHERE order_delivered_customer_date < order_purchase_timestamp
  UNION ALL SELECT 'delivered_without_carrier', order_id FROM o
            WHERE order_delivered_customer_date IS NOT NULL AND order_delivered_carrier_date IS NULL
  UNION ALL SELECT 'delivered_status_no_date', order_id FROM o
            WHERE order_status = 'delivered' AND order_delivered_customer_date IS NULL
  UNION ALL SELECT 'estimate_before_purchase', order_id FROM o WHERE order_estimated_delivery_date < order_purchase_timestamp
  UNION ALL SELECT 'repeated_order_id', order_id FROM rep),
rules AS (SELECT unnest(['purchase_missing', 'approved_before_purchase', 'carrier_before_approved',
                         'delivered_before_purchase', 'delivered_without_carrier', 'delivered_status_no_date',
                         'estimate_before_purchase', 'repeated_order_id']) AS rule),
tot AS (SELECT count(DISTINCT order_id) AS t FROM shop_orders)
SELECT rules.rule, CAST(count(DISTINCT fails.order_id) AS BIGINT) AS orders,
       count(DISTINCT fails.order_id) / any_value(t) AS share
FROM rules LEFT JOIN fails ON rules.rule = fails.rule, tot GROUP BY rules.rule ORDER BY 1
