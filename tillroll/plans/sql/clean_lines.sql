SELECT invoice_no, stock_code, description, quantity, invoice_ts, unit_price, customer_id, country,
    amount::DOUBLE AS amount, year_month, is_return
FROM history_lines
