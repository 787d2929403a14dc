SELECT year_month, count(*) AS line_count, count(line_id) AS feed_lines,
    sum(if(quantity > 0, amount, 0))::DOUBLE AS sales_total,
    sum(if(is_return, amount, 0))::DOUBLE AS return_total
FROM all_lines_cleaned
WHERE source IN ('history', 'feed')
GROUP BY year_month
