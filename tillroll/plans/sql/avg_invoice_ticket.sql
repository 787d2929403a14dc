SELECT (sign(cents) * ((2 * abs(cents) + n) // (2 * n)) / 100)::DOUBLE AS avg_ticket
FROM (SELECT (sum(amount) * 100)::HUGEINT AS cents, count(DISTINCT [invoice_no]) AS n FROM history_sales)
