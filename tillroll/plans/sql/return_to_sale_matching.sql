SELECT r.invoice_no AS return_invoice_no, r.customer_id, r.stock_code, r.invoice_ts AS return_ts,
    r.quantity, r.unit_price AS return_price, s.invoice_no AS sale_invoice_no, s.invoice_ts AS sale_ts,
    s.unit_price AS sale_price, (r.day - s.day)::INTEGER AS days_to_return
FROM (SELECT *, row_number() OVER () AS id FROM history_lines WHERE is_return) r
LEFT JOIN history_sales s
    ON s.customer_id = r.customer_id AND s.stock_code = r.stock_code AND s.invoice_ts <= r.invoice_ts
QUALIFY row_number() OVER (
    PARTITION BY r.id ORDER BY s.invoice_ts DESC, s.invoice_no DESC NULLS LAST, s.unit_price DESC
) = 1
