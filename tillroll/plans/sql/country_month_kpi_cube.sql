SELECT ['country_month', 'country', 'month', 'total'][grouping(country, year_month) + 1] AS level,
    country, year_month, count(DISTINCT [invoice_no]) AS invoices,
    count(DISTINCT [invoice_no]) FILTER (is_return) AS return_invoices,
    count(DISTINCT customer_id) AS customers, sum(if(quantity > 0, amount, 0))::DOUBLE AS revenue,
    revenue / nullif(count(DISTINCT [invoice_no]) FILTER (quantity > 0), 0) AS avg_ticket
FROM history_lines
GROUP BY CUBE (country, year_month)
HAVING count(*) > 0
