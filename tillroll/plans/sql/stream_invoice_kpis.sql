SELECT invoice_day, count(*) AS invoices, count(*) FILTER (has_return) AS return_invoices,
    coalesce(sum(ticket), 0)::DOUBLE AS revenue, revenue / nullif(count(ticket), 0) AS avg_ticket,
    avg(size) AS avg_lines
FROM (
    SELECT min(day) AS invoice_day, bool_or(is_return) AS has_return,
        sum(amount) FILTER (quantity > 0) AS ticket, count(stock_code) AS size
    FROM feed_lines
    GROUP BY invoice_no
)
GROUP BY invoice_day
