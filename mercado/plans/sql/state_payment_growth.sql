-- Per buyer state, payment value of January-August 2017 and 2018 and the percent increase.
WITH pairs AS (
  SELECT b.customer_state AS state, year(o.order_purchase_timestamp) AS y, p.payment_value AS v
  FROM shop_orders o JOIN order_payments p ON o.order_id = p.order_id
  JOIN buyers b ON o.customer_id = b.customer_id
  WHERE year(o.order_purchase_timestamp) IN (2017, 2018)
    AND month(o.order_purchase_timestamp) BETWEEN 1 AND 8),
totals AS (
  SELECT state, sum(CASE WHEN y = 2018 THEN v ELSE 0 END) AS cur,
         sum(CASE WHEN y = 2017 THEN v ELSE 0 END) AS base FROM pairs GROUP BY state),
cents AS (SELECT *, CAST((cur - base) * 100 AS HUGEINT) AS dn, CAST(base * 100 AS HUGEINT) AS dd FROM totals)
SELECT state, CAST(base AS DOUBLE) AS total_base, CAST(cur AS DOUBLE) AS total_current,
       CASE WHEN dd <> 0 THEN sign(dn) * sign(dd) * ((20000 * abs(dn) + abs(dd)) // (2 * abs(dd)))
         / 100::DOUBLE END AS increase
FROM cents ORDER BY state NULLS FIRST
