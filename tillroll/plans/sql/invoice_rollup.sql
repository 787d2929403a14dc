SELECT invoice_no, count(*) AS line_count, count(stock_code) AS coded_lines,
    count(*) FILTER (quantity > 0) AS sale_count,
    sum(if(quantity > 0, amount, 0))::DOUBLE AS sales_total,
    sum(if(is_return, amount, 0))::DOUBLE AS return_total,
    bool_or(is_return) AS has_return, min(invoice_ts) AS first_ts
FROM history_lines
GROUP BY invoice_no
