-- Orders whose paid total and line total (price plus freight) differ by more than a cent or lack a side.
WITH paid AS (SELECT order_id, sum(payment_value) AS paid FROM (SELECT DISTINCT * FROM order_payments) GROUP BY 1),
billed AS (SELECT order_id, sum(price + coalesce(freight_value, 0)) AS billed
           FROM (SELECT DISTINCT * FROM order_lines) GROUP BY 1),
j AS (SELECT coalesce(p.order_id, b.order_id) AS order_id, p.paid, b.billed
      FROM paid p FULL OUTER JOIN billed b ON p.order_id = b.order_id)
SELECT order_id, CAST(paid AS DECIMAL(38, 2)) AS paid, CAST(billed AS DECIMAL(38, 2)) AS billed,
       CAST(paid - billed AS DECIMAL(38, 2)) AS difference,
       CASE WHEN paid IS NULL THEN 'no_payment' WHEN billed IS NULL THEN 'no_lines'
            WHEN paid > billed THEN 'overpaid' ELSE 'underpaid' END AS kind
FROM j WHERE paid IS NULL OR billed IS NULL OR abs(paid - billed) > 0.01 ORDER BY order_id
