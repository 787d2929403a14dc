SELECT customer_id, count(*) AS purchase_days, max(day) AS last_date, avg(gap) AS mean_gap,
    median(gap)::DOUBLE AS median_gap, max(gap)::INTEGER AS max_gap
FROM (
    SELECT customer_id, day, day - lag(day) OVER (PARTITION BY customer_id ORDER BY day) AS gap
    FROM (SELECT DISTINCT customer_id, day FROM history_purchases)
)
GROUP BY customer_id
HAVING purchase_days >= 2
