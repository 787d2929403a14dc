SELECT stock_code, count(*) AS line_count, -sum(quantity)::BIGINT AS units,
    count(usual_price) AS valued_lines,
    coalesce(-sum((quantity * usual_price)::VARCHAR::DECIMAL(28, 2)), 0)::DOUBLE AS value
FROM history_lines LEFT JOIN usual_prices USING (stock_code)
WHERE quantity < 0 AND unit_price = 0 AND customer_id IS NULL
GROUP BY stock_code
