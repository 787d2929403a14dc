WITH days AS (
    SELECT DISTINCT customer_id, day FROM history_purchases
), calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS sale_date FROM days
)
SELECT sale_date, count(DISTINCT customer_id) FILTER (day = sale_date) AS active_1d,
    count(DISTINCT customer_id) FILTER (day > sale_date - 7) AS active_7d,
    count(DISTINCT customer_id) AS active_30d
FROM calendar LEFT JOIN days ON day BETWEEN sale_date - 29 AND sale_date
GROUP BY sale_date
