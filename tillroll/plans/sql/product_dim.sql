SELECT stock_code, first(description ORDER BY description IS NULL, n DESC, description) AS description
FROM (SELECT stock_code, description, count(*) AS n FROM history_lines GROUP BY ALL)
GROUP BY stock_code
