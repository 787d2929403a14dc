SELECT customer_id, sum(amount)::DOUBLE AS spend
FROM history_sales
WHERE customer_id IS NOT NULL
GROUP BY ALL
ORDER BY spend DESC, customer_id
