SELECT stock_code, list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS usual_price
FROM history_sales
WHERE unit_price > 0 AND stock_code IS NOT NULL
GROUP BY stock_code
HAVING count(*) >= 10
