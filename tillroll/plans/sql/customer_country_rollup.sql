SELECT country, customer_id, count(DISTINCT [invoice_no]) AS invoices,
    count(*) FILTER (quantity > 0) AS sale_count,
    sum(if(quantity > 0, amount, 0))::DOUBLE AS sales_total,
    sum(if(is_return, amount, 0))::DOUBLE AS return_total,
    coalesce(sum(amount), 0)::DOUBLE AS net_total,
    min(invoice_ts) AS first_ts, max(invoice_ts) AS last_ts
FROM history_lines
GROUP BY country, customer_id
