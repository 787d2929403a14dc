SELECT count(DISTINCT [invoice_no]) FILTER (is_return) AS return_invoices,
    count(DISTINCT [invoice_no]) AS invoices,
    ((20000 * return_invoices + invoices) // nullif(2 * invoices, 0) / 100)::DOUBLE AS pct
FROM history_lines
