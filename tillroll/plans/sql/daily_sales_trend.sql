WITH calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM history_sales
), days AS (
    SELECT day, coalesce(sum(amount), 0) AS sold,
        count(DISTINCT [invoice_no]) FILTER (quantity > 0) AS invoices
    FROM calendar LEFT JOIN history_sales USING (day)
    GROUP BY day
)
SELECT day AS sale_date, sold::DOUBLE AS revenue, invoices,
    avg(sold) OVER (ORDER BY day ROWS 6 PRECEDING)::DOUBLE AS mean_7d,
    sum(sold) OVER (ORDER BY day)::DOUBLE AS running_revenue
FROM days
