-- Persons by first purchase month and how many buy again at each later month offset.
WITH po AS (SELECT DISTINCT b.customer_unique_id AS person,
                   CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS m
            FROM (SELECT DISTINCT * FROM shop_orders) o JOIN buyers b ON o.customer_id = b.customer_id
            WHERE o.order_purchase_timestamp IS NOT NULL),
cohort AS (SELECT person, min(m) AS c FROM po GROUP BY 1),
sizes AS (SELECT c, count(*) AS size FROM cohort GROUP BY 1),
act AS (SELECT cohort.c, CAST((year(po.m) - year(cohort.c)) * 12 + month(po.m) - month(cohort.c) AS INTEGER) AS k,
               count(*) AS n
        FROM po JOIN cohort ON po.person = cohort.person GROUP BY 1, 2)
SELECT act.c AS cohort_month, k AS month_offset, CAST(size AS BIGINT) AS cohort_size,
       CAST(n AS BIGINT) AS active, n / size AS retention
FROM act JOIN sizes ON act.c = sizes.c ORDER BY 1, 2
