SELECT count(DISTINCT [invoice_no]) AS invoice_count FROM history_lines
