SELECT r.line_id, customer_id, stock_code, r.invoice_ts AS return_ts, -r.quantity::BIGINT AS returned_units,
    count(*) AS matching_sales, max(s.invoice_ts) AS last_sale_ts
FROM feed_lines r JOIN feed_lines s USING (customer_id, stock_code)
WHERE r.is_return AND s.quantity > 0
    AND s.invoice_ts BETWEEN r.invoice_ts - INTERVAL 168 HOURS AND r.invoice_ts
GROUP BY ALL
