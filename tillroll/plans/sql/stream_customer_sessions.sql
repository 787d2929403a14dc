WITH marked AS (
    SELECT *, invoice_ts > lag(invoice_ts) OVER (PARTITION BY customer_id ORDER BY invoice_ts)
        + INTERVAL 30 MINUTES AS after_break
    FROM feed_lines
    WHERE customer_id IS NOT NULL AND invoice_ts IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_break) OVER (PARTITION BY customer_id ORDER BY invoice_ts) AS visit
    FROM marked
)
SELECT customer_id, min(invoice_ts) AS first_ts, max(invoice_ts) AS last_ts, count(*) AS line_count,
    count(DISTINCT [invoice_no]) AS invoices, coalesce(sum(amount), 0)::DOUBLE AS net_total
FROM numbered
GROUP BY customer_id, visit
