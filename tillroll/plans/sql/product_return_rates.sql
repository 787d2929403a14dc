SELECT stock_code, sum(greatest(quantity, 0))::BIGINT AS units_sold,
    -sum(least(quantity, 0))::BIGINT AS units_returned,
    units_returned / nullif(units_sold, 0) AS return_rate,
    count(DISTINCT [invoice_no]) FILTER (is_return) AS return_invoices, sum(amount)::DOUBLE AS net_revenue
FROM history_lines
WHERE quantity != 0
GROUP BY stock_code
