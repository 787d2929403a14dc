SELECT country, sum(amount)::DOUBLE AS spend
FROM history_sales
WHERE country != 'United Kingdom'
GROUP BY ALL
ORDER BY spend DESC, country
LIMIT 5
