-- Walks through each customer's days with a product, counting the sold units used up so far.
WITH RECURSIVE days AS (
    SELECT customer_id, stock_code, day, sum(greatest(quantity, 0)) AS sold,
        -sum(least(quantity, 0)) AS returned,
        row_number() OVER in_order AS step, sum(sum(greatest(quantity, 0))) OVER in_order AS stocked
    FROM history_lines
    WHERE customer_id IS NOT NULL AND stock_code IS NOT NULL AND day IS NOT NULL AND quantity != 0
    GROUP BY customer_id, stock_code, day
    WINDOW in_order AS (PARTITION BY customer_id, stock_code ORDER BY day)
), walk AS (
    SELECT *, 0::HUGEINT AS used_before, least(returned, stocked) AS used FROM days WHERE step = 1
    UNION ALL
    SELECT d.*, w.used, least(w.used + d.returned, d.stocked)
    FROM walk w JOIN days d
        ON d.customer_id = w.customer_id AND d.stock_code = w.stock_code AND d.step = w.step + 1
)
SELECT customer_id, stock_code, r.day AS return_date, s.day AS sale_date,
    (least(r.used, s.stocked) - greatest(r.used_before, s.stocked - s.sold))::BIGINT AS units
FROM walk r JOIN days s USING (customer_id, stock_code)
WHERE r.returned > 0 AND units > 0
UNION ALL
SELECT customer_id, stock_code, day, NULL, (returned - (used - used_before))::BIGINT AS units
FROM walk
WHERE units > 0
