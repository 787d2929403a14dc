SELECT strftime(invoice_ts, '%Y-%m') AS year_month, count(*) AS line_count,
    sum(raw.units)::BIGINT AS units, count(usual_price) AS valued_lines,
    coalesce(sum((raw.units * usual_price)::VARCHAR::DECIMAL(28, 2)), 0)::DOUBLE AS value
FROM all_rows_typed raw LEFT JOIN usual_prices USING (stock_code)
WHERE source = 'history' AND price IS NULL AND raw.units > 0
GROUP BY 1
