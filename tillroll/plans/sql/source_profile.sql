WITH names AS (
    SELECT ['invoice_no', 'stock_code', 'description', 'quantity', 'invoice_date', 'unit_price',
        'customer_id', 'country'] AS columns
), fields AS (
    SELECT unnest((SELECT columns FROM names)) AS column_name,
        unnest([invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id,
            country]) AS text,
        unnest([false, false, false, units IS NULL, invoice_ts IS NULL, price IS NULL,
            customer IS NULL, false]) AS blanked
    FROM all_rows_typed
    WHERE source = 'history'
)
SELECT column_name, count(blanked) AS row_count, count(blanked) - count(text) AS null_count,
    count(text) FILTER (blanked) AS unreadable_count, count(DISTINCT text) AS distinct_count,
    max(length(text))::INTEGER AS max_length
FROM (SELECT unnest(columns) AS column_name FROM names)
LEFT JOIN fields USING (column_name)
GROUP BY column_name
