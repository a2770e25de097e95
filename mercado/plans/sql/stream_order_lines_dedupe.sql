-- One row per order line key.
SELECT DISTINCT * FROM order_lines WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL
