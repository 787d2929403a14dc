SELECT count(DISTINCT customer_id) AS customer_count FROM history_lines
