WITH cohorts AS (
    SELECT customer_id, min(month) AS cohort, count(*) OVER (PARTITION BY min(month)) AS cohort_size
    FROM history_purchases
    GROUP BY customer_id
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, date_diff('month', cohort, month)::INTEGER AS months_since,
    cohort_size, count(DISTINCT customer_id) AS active_customers,
    active_customers / cohort_size AS retention, sum(amount)::DOUBLE AS revenue
FROM history_purchases JOIN cohorts USING (customer_id)
GROUP BY cohort, month, cohort_size
