-- Recency, frequency and monetary value per person with quintile scores from exact positions.
WITH o AS (SELECT DISTINCT * FROM shop_orders WHERE order_purchase_timestamp IS NOT NULL),
po AS (SELECT b.customer_unique_id AS person, o.order_id, o.order_purchase_timestamp AS t
       FROM o JOIN buyers b ON o.customer_id = b.customer_id),
ref AS (SELECT max(t) AS r FROM po),
paid AS (SELECT order_id, sum(payment_value) AS v FROM (SELECT DISTINCT * FROM order_payments) GROUP BY 1),
pp AS (SELECT x.person, coalesce(sum(paid.v), 0) AS v
       FROM (SELECT DISTINCT person, order_id FROM po) x LEFT JOIN paid ON x.order_id = paid.order_id GROUP BY 1),
base AS (SELECT po.person, CAST(trunc((epoch(any_value(ref.r)) - epoch(max(t))) / 86400) AS BIGINT) AS recency_days,
                CAST(count(DISTINCT order_id) AS BIGINT) AS frequency
         FROM po, ref GROUP BY po.person),
j AS (SELECT base.*, CAST(pp.v AS DECIMAL(38, 2)) AS monetary FROM base JOIN pp ON base.person = pp.person),
n AS (SELECT count(*) AS n FROM j)
SELECT person AS customer_unique_id, recency_days, frequency, monetary,
       CAST(((row_number() OVER (ORDER BY recency_days DESC, person) - 1) * 5) // n + 1 AS INTEGER) AS r_score,
       CAST(((row_number() OVER (ORDER BY frequency, person) - 1) * 5) // n + 1 AS INTEGER) AS f_score,
       CAST(((row_number() OVER (ORDER BY monetary, person) - 1) * 5) // n + 1 AS INTEGER) AS m_score
FROM j, n ORDER BY 1
