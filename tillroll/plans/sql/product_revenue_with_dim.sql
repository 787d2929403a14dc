SELECT stock_code, revenue, description
FROM (SELECT stock_code, sum(amount)::DOUBLE AS revenue FROM history_sales GROUP BY ALL)
LEFT JOIN product_dim USING (stock_code)
ORDER BY revenue DESC, stock_code NULLS FIRST
