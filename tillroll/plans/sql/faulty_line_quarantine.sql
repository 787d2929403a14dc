SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country,
    concat_ws(',',
        CASE WHEN unit_price IS NULL THEN 'no_price' WHEN price IS NULL THEN 'bad_price' END,
        CASE WHEN quantity IS NOT NULL AND units IS NULL THEN 'bad_quantity' END,
        CASE WHEN invoice_date IS NOT NULL AND invoice_ts IS NULL THEN 'bad_date' END,
        CASE WHEN customer_id IS NOT NULL AND customer IS NULL THEN 'bad_customer' END
    ) AS faults,
    price IS NULL AS dropped
FROM all_rows_typed
WHERE source = 'history' AND faults != ''
