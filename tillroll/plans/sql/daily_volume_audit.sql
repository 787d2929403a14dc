WITH days AS (
    SELECT day, count(DISTINCT [invoice_no]) AS invoices FROM history_lines GROUP BY day
), calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM days
), counted AS (
    SELECT day, coalesce(invoices, 0) AS invoices FROM calendar LEFT JOIN days USING (day)
)
SELECT own.day AS invoice_day, own.invoices, median(near.invoices) AS usual_invoices,
    CASE WHEN own.invoices * 2 < usual_invoices THEN 'low'
        WHEN own.invoices > usual_invoices * 2 THEN 'high' END AS alert
FROM counted own
JOIN counted near ON near.day BETWEEN own.day - 21 AND own.day + 21 AND (near.day - own.day) % 7 = 0
GROUP BY own.day, own.invoices
