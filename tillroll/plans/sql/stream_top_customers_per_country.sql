SELECT country, customer_id, sum(amount)::DOUBLE AS spend,
    row_number() OVER (PARTITION BY country ORDER BY sum(amount) DESC, customer_id)::INTEGER AS rank
FROM all_lines_cleaned
WHERE source IN ('history', 'feed') AND quantity > 0 AND customer_id IS NOT NULL
GROUP BY country, customer_id
QUALIFY rank <= 3
