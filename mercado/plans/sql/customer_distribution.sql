-- Customer ids per state and the state's percent of all ids; the ten largest states.
WITH per_state AS (SELECT customer_state, count(customer_id) AS n FROM buyers GROUP BY 1),
everything AS (SELECT count(customer_id) AS total FROM buyers)
SELECT customer_state, CAST(n AS BIGINT) AS total_customers,
       CASE WHEN total <> 0 THEN ((20000 * n + total) // (2 * total)) / 100::DOUBLE END
         AS customer_distribution_statewise
FROM per_state, everything ORDER BY total_customers DESC, customer_state NULLS FIRST LIMIT 10
