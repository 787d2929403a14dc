SELECT * REPLACE (
    nullif(invoice_no, '') AS invoice_no, nullif(stock_code, '') AS stock_code,
    nullif(description, '') AS description, nullif(country, '') AS country
)
FROM clean_lines
