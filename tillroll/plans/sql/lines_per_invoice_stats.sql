SELECT min(size) AS min_lines, max(size) AS max_lines,
    ((200 * sum(size) + count(*)) // (2 * count(*)) / 100)::DOUBLE AS avg_lines
FROM (SELECT count(stock_code) AS size FROM history_lines GROUP BY invoice_no)
