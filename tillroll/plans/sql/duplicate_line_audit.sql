SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country,
    count(*) AS copies, (sum(amount) - min(amount))::DOUBLE AS excess_amount
FROM all_rows_typed
WHERE source = 'history'
GROUP BY ALL
HAVING copies > 1
