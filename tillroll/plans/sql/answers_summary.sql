SELECT 1 AS question, 'invoice_count' AS metric, NULL::VARCHAR AS entity, invoice_count::DOUBLE AS value
FROM distinct_invoice_count
UNION ALL SELECT 2, 'customer_count', NULL, customer_count FROM distinct_customer_count
UNION ALL SELECT 3, 'revenue', NULL, revenue FROM gross_revenue
UNION ALL SELECT 4, 'units', detail, value FROM report_previews
    WHERE report = 'product_units_rank' AND position = 1
UNION ALL SELECT 5, 'spend', entity, value FROM report_previews
    WHERE report = 'customer_spend_rank' AND position = 1
UNION ALL SELECT 6, 'spend', country, spend FROM top_countries_excl_home
UNION ALL SELECT 7, 'avg_ticket', NULL, avg_ticket FROM avg_invoice_ticket
UNION ALL SELECT 8, unnest(['min_lines', 'max_lines', 'avg_lines']), NULL,
    unnest([min_lines, max_lines, avg_lines]) FROM lines_per_invoice_stats
UNION ALL SELECT 9, 'sales', entity, value FROM report_previews
    WHERE report = 'monthly_sales' AND position = 1
UNION ALL SELECT 10, unnest(['return_invoices', 'invoices', 'pct']), NULL,
    unnest([return_invoices, invoices, pct]) FROM return_invoice_rate
