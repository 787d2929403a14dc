-- The priced rows of all sources as cleaned lines, with exact decimal amounts.
SELECT source, line_id, posted_at, correction_id, is_void,
    invoice_no, stock_code, description, units AS quantity, invoice_ts, price AS unit_price,
    customer AS customer_id, country, amount, strftime(invoice_ts, '%Y-%m') AS year_month,
    coalesce(units < 0, false) AS is_return,
    invoice_ts::DATE AS day, date_trunc('month', invoice_ts)::DATE AS month
FROM all_rows_typed
WHERE price IS NOT NULL
