SELECT stock_code, description, sum(quantity)::BIGINT AS units
FROM history_sales
GROUP BY ALL
ORDER BY units DESC, stock_code NULLS FIRST, description NULLS FIRST
