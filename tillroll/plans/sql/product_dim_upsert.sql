SELECT stock_code, first(description ORDER BY invoice_ts DESC, description) FILTER (describes) AS description,
    max(invoice_ts) FILTER (describes) AS described_at, min(invoice_ts) AS first_seen
FROM (
    SELECT *, quantity > 0 AND description IS NOT NULL AND invoice_ts IS NOT NULL AS describes
    FROM all_lines_cleaned
    WHERE source IN ('history', 'feed') AND stock_code IS NOT NULL
)
GROUP BY stock_code
