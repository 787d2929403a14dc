SELECT column_name, spelling,
    first(spelling) OVER (
        PARTITION BY column_name,
            trim(translate(spelling, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), ' ')
        ORDER BY count(*) DESC, spelling
    ) AS usual_spelling,
    count(*) AS line_count, sum(if(quantity > 0, amount, 0))::DOUBLE AS revenue
FROM (
    SELECT quantity, amount, unnest(['stock_code', 'country']) AS column_name,
        unnest([stock_code, country]) AS spelling
    FROM history_lines
)
WHERE spelling IS NOT NULL
GROUP BY column_name, spelling
QUALIFY spelling != usual_spelling
