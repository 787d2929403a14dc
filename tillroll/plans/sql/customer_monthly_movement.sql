WITH buyers AS (
    SELECT DISTINCT customer_id, month, month = min(month) OVER (PARTITION BY customer_id) AS is_new
    FROM history_purchases
), earlier AS (
    SELECT customer_id, (month + INTERVAL 1 MONTH)::DATE AS month, true AS was_active FROM buyers
), calendar AS (
    SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM buyers
)
SELECT strftime(month, '%Y-%m') AS year_month, count(is_new) AS active,
    count(*) FILTER (is_new) AS new_customers, count(is_new) FILTER (was_active) AS retained,
    count(*) FILTER (NOT is_new AND was_active IS NULL) AS won_back,
    count(was_active) FILTER (is_new IS NULL) AS lapsed
FROM calendar
LEFT JOIN (SELECT * FROM buyers FULL JOIN earlier USING (customer_id, month)) USING (month)
GROUP BY month
