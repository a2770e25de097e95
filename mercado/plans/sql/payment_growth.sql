-- Payment value of January-August 2018 against 2017 and the percent increase.
WITH pairs AS (
  SELECT year(o.order_purchase_timestamp) AS y, p.payment_value AS v
  FROM shop_orders o JOIN order_payments p ON o.order_id = p.order_id
  WHERE year(o.order_purchase_timestamp) IN (2017, 2018)
    AND month(o.order_purchase_timestamp) BETWEEN 1 AND 8),
totals AS (
  SELECT sum(CASE WHEN y = 2018 THEN v ELSE 0 END) AS cur,
         sum(CASE WHEN y = 2017 THEN v ELSE 0 END) AS base FROM pairs),
cents AS (SELECT cur, base, CAST((cur - base) * 100 AS HUGEINT) AS dn,
                 CAST(base * 100 AS HUGEINT) AS dd FROM totals)
SELECT CAST(cur AS DOUBLE) AS total_2018, CAST(base AS DOUBLE) AS total_2017,
       CASE WHEN dd <> 0 THEN sign(dn) * sign(dd) * ((20000 * abs(dn) + abs(dd)) // (2 * abs(dd)))
         / 100::DOUBLE END AS percentage_increase
FROM cents
