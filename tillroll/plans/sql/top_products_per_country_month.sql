SELECT country, year_month,
    row_number() OVER (PARTITION BY country, year_month ORDER BY sum(amount) DESC, stock_code)::INTEGER AS rank,
    stock_code, sum(amount)::DOUBLE AS revenue, sum(quantity)::BIGINT AS units
FROM history_sales
WHERE stock_code IS NOT NULL
GROUP BY country, year_month, stock_code
QUALIFY rank <= 3
