-- Per table: rows, exact repeats, key values on two or more distinct rows, most copies of one row.
WITH s AS (
  SELECT 'shop_orders' AS table_name, (SELECT count(*) FROM shop_orders) AS rows,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS d,
         (SELECT count(*) FROM (SELECT order_id FROM (SELECT DISTINCT * FROM shop_orders) GROUP BY 1 HAVING count(*) > 1)) AS k,
         (SELECT max(_c) FROM (SELECT *, count(*) AS _c FROM shop_orders GROUP BY ALL)) AS m
  UNION ALL
  SELECT 'buyers', (SELECT count(*) FROM buyers), (SELECT count(*) FROM (SELECT DISTINCT * FROM buyers)),
         (SELECT count(*) FROM (SELECT customer_id FROM (SELECT DISTINCT * FROM buyers) GROUP BY 1 HAVING count(*) > 1)),
         (SELECT max(_c) FROM (SELECT *, count(*) AS _c FROM buyers GROUP BY ALL))
  UNION ALL
  SELECT 'order_payments', (SELECT count(*) FROM order_payments), (SELECT count(*) FROM (SELECT DISTINCT * FROM order_payments)),
         (SELECT count(*) FROM (SELECT order_id, payment_sequential FROM (SELECT DISTINCT * FROM order_payments) GROUP BY 1, 2 HAVING count(*) > 1)),
         (SELECT max(_c) FROM (SELECT *, count(*) AS _c FROM order_payments GROUP BY ALL))
  UNION ALL
  SELECT 'order_lines', (SELECT count(*) FROM order_lines), (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)),
         (SELECT count(*) FROM (SELECT order_id, order_item_id FROM (SELECT DISTINCT * FROM order_lines) GROUP BY 1, 2 HAVING count(*) > 1)),
         (SELECT max(_c) FROM (SELECT *, count(*) AS _c FROM order_lines GROUP BY ALL))
  UNION ALL
  SELECT 'merchants', (SELECT count(*) FROM merchants), (SELECT count(*) FROM (SELECT DISTINCT * FROM merchants)),
         (SELECT count(*) FROM (SELECT seller_id FROM (SELECT DISTINCT * FROM merchants) GROUP BY 1 HAVING count(*) > 1)),
         (SELECT max(_c) FROM (SELECT *, count(*) AS _c FROM merchants GROUP BY ALL))
  UNION ALL
  SELECT 'catalog_products', (SELECT count(*) FROM catalog_products), (SELECT count(*) FROM (SELECT DISTINCT * FROM catalog_products)),
         (SELECT count(*) FROM (SELECT product_id FROM (SELECT DISTINCT * FROM catalog_products) GROUP BY 1 HAVING count(*) > 1)),
         (SELECT max(_c) FROM (SELECT *, count(*) AS _c FROM catalog_products GROUP BY ALL))
  UNION ALL
  SELECT 'order_reviews', (SELECT count(*) FROM order_reviews), (SELECT count(*) FROM (SELECT DISTINCT * FROM order_reviews)),
         (SELECT count(*) FROM (SELECT review_id, order_id FROM (SELECT DISTINCT * FROM order_reviews) GROUP BY 1, 2 HAVING count(*) > 1)),
         (SELECT max(_c) FROM (SELECT *, count(*) AS _c FROM order_reviews GROUP BY ALL))
  UNION ALL
  SELECT 'zip_locations', (SELECT count(*) FROM zip_locations), (SELECT count(*) FROM (SELECT DISTINCT * FROM zip_locations)),
         NULL, (SELECT max(_c) FROM (SELECT *, count(*) AS _c FROM zip_locations GROUP BY ALL)))
SELECT table_name, CAST(rows AS BIGINT) AS rows, CAST(rows - d AS BIGINT) AS repeated_rows,
       CAST(k AS BIGINT) AS conflicting_keys, CAST(m AS BIGINT) AS max_copies
FROM s ORDER BY table_name
