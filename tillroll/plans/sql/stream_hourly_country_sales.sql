SELECT date_trunc('hour', invoice_ts) AS hour_start, country, count(*) AS line_count,
    sum(if(quantity > 0, quantity, 0))::BIGINT AS units_sold,
    sum(if(quantity > 0, amount, 0))::DOUBLE AS sales_total,
    sum(if(is_return, amount, 0))::DOUBLE AS return_total
FROM feed_lines
WHERE invoice_ts IS NOT NULL
GROUP BY ALL
