SELECT grain, slot, sum(amount)::DOUBLE AS revenue, count(DISTINCT [invoice_no]) AS invoices,
    sum(amount)::DOUBLE / nullif(sum(sum(amount)) OVER (PARTITION BY grain), 0)::DOUBLE AS share,
    row_number() OVER (PARTITION BY grain ORDER BY sum(amount) DESC, slot)::INTEGER AS rank
FROM (
    SELECT invoice_no, amount, unnest(['month', 'weekday', 'hour']) AS grain,
        unnest([month(invoice_ts), isodow(invoice_ts), hour(invoice_ts)])::INTEGER AS slot
    FROM history_sales
    WHERE invoice_ts IS NOT NULL
)
GROUP BY grain, slot
