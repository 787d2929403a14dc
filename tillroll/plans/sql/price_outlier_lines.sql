SELECT invoice_no, stock_code, invoice_ts, quantity, unit_price, usual_price,
    if(unit_price > usual_price, 'high', 'low') AS direction
FROM history_sales JOIN usual_prices USING (stock_code)
WHERE unit_price > 4 * usual_price OR unit_price < usual_price / 4
