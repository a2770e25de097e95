-- Per join path: rows checked, rows whose non-NULL reference has no match, and NULL references.
SELECT * FROM (
  SELECT 'orders_to_buyers' AS relation, CAST(count(*) AS BIGINT) AS rows_checked,
         CAST(count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM buyers WHERE customer_id IS NOT NULL)) AS BIGINT) AS orphan_rows,
         CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_refs FROM shop_orders
  UNION ALL
  SELECT 'payments_to_orders', count(*),
         count(*) FILTER (WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)),
         count(*) FILTER (WHERE order_id IS NULL) FROM order_payments
  UNION ALL
  SELECT 'lines_to_orders', count(*),
         count(*) FILTER (WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)),
         count(*) FILTER (WHERE order_id IS NULL) FROM order_lines
  UNION ALL
  SELECT 'reviews_to_orders', count(*),
         count(*) FILTER (WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)),
         count(*) FILTER (WHERE order_id IS NULL) FROM order_reviews
  UNION ALL
  SELECT 'lines_to_merchants', count(*),
         count(*) FILTER (WHERE seller_id IS NOT NULL AND seller_id NOT IN (SELECT seller_id FROM merchants WHERE seller_id IS NOT NULL)),
         count(*) FILTER (WHERE seller_id IS NULL) FROM order_lines
  UNION ALL
  SELECT 'lines_to_products', count(*),
         count(*) FILTER (WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM catalog_products WHERE product_id IS NOT NULL)),
         count(*) FILTER (WHERE product_id IS NULL) FROM order_lines
  UNION ALL
  SELECT 'buyers_to_zips', count(*),
         count(*) FILTER (WHERE customer_zip_code_prefix IS NOT NULL AND customer_zip_code_prefix NOT IN (SELECT geolocation_zip_code_prefix FROM zip_locations WHERE geolocation_zip_code_prefix IS NOT NULL)),
         count(*) FILTER (WHERE customer_zip_code_prefix IS NULL) FROM buyers
  UNION ALL
  SELECT 'merchants_to_zips', count(*),
         count(*) FILTER (WHERE seller_zip_code_prefix IS NOT NULL AND seller_zip_code_prefix NOT IN (SELECT geolocation_zip_code_prefix FROM zip_locations WHERE geolocation_zip_code_prefix IS NOT NULL)),
         count(*) FILTER (WHERE seller_zip_code_prefix IS NULL) FROM merchants
) ORDER BY relation
