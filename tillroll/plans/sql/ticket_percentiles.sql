SELECT country, len(sorted) AS tickets,
    sorted[(tickets * 25 + 99) // 100] AS p25, sorted[(tickets * 50 + 99) // 100] AS p50,
    sorted[(tickets * 75 + 99) // 100] AS p75, sorted[(tickets * 99 + 99) // 100] AS p99,
    sorted[-1] AS max_ticket
FROM (
    SELECT country, list(ticket::DOUBLE ORDER BY ticket) AS sorted
    FROM (SELECT country, sum(amount) AS ticket FROM history_sales GROUP BY country, invoice_no)
    GROUP BY country
)
