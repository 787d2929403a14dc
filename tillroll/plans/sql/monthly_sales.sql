SELECT year_month, sum(amount)::DOUBLE AS sales
FROM history_sales
GROUP BY ALL
ORDER BY sales DESC, year_month NULLS FIRST
