SELECT stock_code, earned::DOUBLE AS revenue, position, so_far::DOUBLE / overall::DOUBLE AS cumulative_share,
    CASE WHEN (so_far - earned) * 100 < overall * 80 THEN 'A'
        WHEN (so_far - earned) * 100 < overall * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM (
    SELECT *, row_number() OVER ranking AS position, sum(earned) OVER ranking AS so_far,
        sum(earned) OVER () AS overall
    FROM (SELECT stock_code, sum(amount) AS earned FROM history_sales GROUP BY ALL)
    WHERE stock_code IS NOT NULL AND earned > 0
    WINDOW ranking AS (ORDER BY earned DESC, stock_code)
)
