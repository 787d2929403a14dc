WITH RECURSIVE totals AS (
    SELECT count(DISTINCT invoice_no) AS n, greatest(10, ceil(n / 1000)) AS needed FROM basket_items
), held AS (
    SELECT invoice_no, [stock_code] AS codes FROM basket_items
    UNION ALL
    SELECT invoice_no, list_append(codes, stock_code)
    FROM held JOIN basket_items USING (invoice_no)
    WHERE stock_code > codes[-1]
    QUALIFY count(*) OVER (PARTITION BY codes, stock_code) >= (SELECT needed FROM totals)
)
SELECT codes, len(codes)::INTEGER AS set_size, count(*) AS baskets,
    count(*) / (SELECT n FROM totals) AS support
FROM held
WHERE len(codes) >= 2
GROUP BY codes
