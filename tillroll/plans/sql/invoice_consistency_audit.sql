SELECT invoice_no, count(*) AS line_count, count(DISTINCT customer_id) AS customer_count,
    count(DISTINCT country) AS country_count, count(DISTINCT invoice_ts) AS time_count
FROM history_lines
WHERE invoice_no IS NOT NULL
GROUP BY invoice_no
HAVING greatest(customer_count, country_count, time_count) > 1
