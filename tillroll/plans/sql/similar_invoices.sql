WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY invoice_no) AS size FROM basket_items QUALIFY size >= 10
)
SELECT a.invoice_no AS invoice_a, b.invoice_no AS invoice_b, count(*)::INTEGER AS shared_codes,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM items a JOIN items b ON a.stock_code = b.stock_code AND a.invoice_no < b.invoice_no
GROUP BY a.invoice_no, b.invoice_no, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
