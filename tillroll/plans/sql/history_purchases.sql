SELECT * FROM history_sales WHERE customer_id IS NOT NULL AND invoice_ts IS NOT NULL
