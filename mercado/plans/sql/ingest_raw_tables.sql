-- Load report per source table: rows read, exact repeats, rejected distinct rows and rows written.
WITH s AS (
  SELECT 'buyers' AS table_name, (SELECT count(*) FROM buyers) AS r,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM buyers)) AS d,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM buyers) WHERE customer_id IS NULL) AS j
  UNION ALL
  SELECT 'catalog_products' AS table_name, (SELECT count(*) FROM catalog_products) AS r,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM catalog_products)) AS d,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM catalog_products) WHERE product_id IS NULL) AS j
  UNION ALL
  SELECT 'merchants' AS table_name, (SELECT count(*) FROM merchants) AS r,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM merchants)) AS d,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM merchants) WHERE seller_id IS NULL) AS j
  UNION ALL
  SELECT 'order_lines' AS table_name, (SELECT count(*) FROM order_lines) AS r,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)) AS d,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines) WHERE order_id IS NULL OR coalesce(price < 0, false) OR coalesce(freight_value < 0, false)) AS j
  UNION ALL
  SELECT 'order_payments' AS table_name, (SELECT count(*) FROM order_payments) AS r,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM order_payments)) AS d,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM order_payments) WHERE order_id IS NULL OR coalesce(payment_value < 0, false)) AS j
  UNION ALL
  SELECT 'order_reviews' AS table_name, (SELECT count(*) FROM order_reviews) AS r,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM order_reviews)) AS d,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM order_reviews) WHERE review_id IS NULL OR coalesce(review_score NOT BETWEEN 1 AND 5, false)) AS j
  UNION ALL
  SELECT 'shop_orders' AS table_name, (SELECT count(*) FROM shop_orders) AS r,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS d,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders) WHERE order_id IS NULL) AS j
  UNION ALL
  SELECT 'zip_locations' AS table_name, (SELECT count(*) FROM zip_locations) AS r,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM zip_locations)) AS d,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM zip_locations) WHERE geolocation_zip_code_prefix IS NULL) AS j)
SELECT table_name, CAST(r AS BIGINT) AS rows_read, CAST(r - d AS BIGINT) AS repeated_rows,
       CAST(j AS BIGINT) AS rows_rejected, CAST(d - j AS BIGINT) AS rows_written
FROM s ORDER BY table_name
