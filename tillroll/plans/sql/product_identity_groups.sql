WITH RECURSIVE codes AS (
    SELECT stock_code, sum(amount) AS revenue FROM history_sales WHERE stock_code IS NOT NULL GROUP BY ALL
), names AS (
    SELECT DISTINCT stock_code, nullif(trim(regexp_replace(
        translate(description, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), ' +', ' ', 'g'
    ), ' '), '') AS name
    FROM history_sales
    WHERE stock_code IS NOT NULL
), reached AS (
    SELECT stock_code, stock_code AS other FROM codes
    UNION
    SELECT reached.stock_code, b.stock_code
    FROM reached JOIN names a ON a.stock_code = reached.other JOIN names b ON b.name = a.name
)
SELECT reached.stock_code, min(other) AS group_code, count(*) AS group_size,
    sum(revenue)::DOUBLE AS group_revenue
FROM reached JOIN codes ON codes.stock_code = reached.other
GROUP BY reached.stock_code
