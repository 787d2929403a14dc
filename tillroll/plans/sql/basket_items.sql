SELECT DISTINCT invoice_no, stock_code
FROM history_sales
WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL
