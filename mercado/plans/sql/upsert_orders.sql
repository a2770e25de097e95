-- One current row per order id; repeated deliveries of an order are identical rows.
SELECT DISTINCT * FROM shop_orders WHERE order_id IS NOT NULL
