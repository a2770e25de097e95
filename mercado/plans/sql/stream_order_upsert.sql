-- One current row per order id among valid rows (ids present, known status).
SELECT DISTINCT * FROM shop_orders
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
  AND order_status IN ('delivered', 'shipped', 'canceled', 'unavailable', 'invoiced', 'processing',
                       'created', 'approved')
