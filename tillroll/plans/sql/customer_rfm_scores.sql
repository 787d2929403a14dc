SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM (
    SELECT customer_id, (max(max(day)) OVER () - max(day))::INTEGER AS recency_days,
        count(DISTINCT [invoice_no]) AS frequency, sum(amount)::DOUBLE AS spend
    FROM history_purchases
    GROUP BY customer_id
)
