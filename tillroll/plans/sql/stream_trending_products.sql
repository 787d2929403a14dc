SELECT window_start,
    row_number() OVER (PARTITION BY window_start ORDER BY sum(quantity) DESC, stock_code)::INTEGER AS rank,
    stock_code, sum(quantity)::BIGINT AS units
FROM (SELECT *, day - unnest(range(7))::INTEGER AS window_start FROM feed_lines)
WHERE quantity > 0 AND stock_code IS NOT NULL AND day IS NOT NULL
GROUP BY window_start, stock_code
QUALIFY rank <= 5
