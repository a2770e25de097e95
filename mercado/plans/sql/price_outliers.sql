-- Distinct lines priced above three times their product's median price (products with 3+ lines).
WITH l AS (SELECT DISTINCT * FROM order_lines),
med AS (SELECT product_id, median(CAST(price AS DOUBLE)) AS m FROM l GROUP BY 1 HAVING count(*) >= 3)
SELECT l.order_id, l.order_item_id, l.product_id, l.seller_id, l.price, med.m AS median_price,
       CAST(l.price AS DOUBLE) / med.m AS ratio
FROM l JOIN med ON l.product_id = med.product_id WHERE CAST(l.price AS DOUBLE) > 3 * med.m ORDER BY 1, 2
