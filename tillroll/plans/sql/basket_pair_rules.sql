WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY stock_code) AS holders, count(DISTINCT invoice_no) OVER () AS n
    FROM basket_items
)
SELECT a.stock_code AS code_a, b.stock_code AS code_b, count(*) AS baskets, baskets / a.n AS support,
    baskets / a.holders AS confidence_ab, baskets / b.holders AS confidence_ba,
    baskets * a.n / (a.holders * b.holders) AS lift
FROM items a JOIN items b ON a.invoice_no = b.invoice_no AND a.stock_code < b.stock_code
GROUP BY a.stock_code, b.stock_code, a.holders, b.holders, a.n
HAVING baskets >= 5
