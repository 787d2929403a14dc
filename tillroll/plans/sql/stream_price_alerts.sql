SELECT line_id, invoice_no, stock_code, unit_price, usual_price,
    CASE WHEN usual_price IS NULL THEN 'no_usual_price' WHEN unit_price > 4 * usual_price THEN 'high'
        WHEN unit_price < usual_price / 4 THEN 'low' END AS alert
FROM feed_lines LEFT JOIN usual_prices USING (stock_code)
WHERE quantity > 0 AND stock_code IS NOT NULL AND alert IS NOT NULL
