SELECT customer_id, sum(amount)::DOUBLE AS spend, count(*) AS sale_count, min(invoice_ts) AS first_ts,
    max(invoice_ts) AS last_ts, if(count(DISTINCT source) = 2, 'both', min(source)) AS origin
FROM all_lines_cleaned
WHERE source IN ('history', 'feed') AND quantity > 0 AND customer_id IS NOT NULL
GROUP BY customer_id
