SELECT 'distinct_invoice_count' AS report, count(*) AS row_count, sum(invoice_count)::DOUBLE AS measure_total
FROM distinct_invoice_count
UNION ALL SELECT 'distinct_customer_count', count(*), sum(customer_count) FROM distinct_customer_count
UNION ALL SELECT 'gross_revenue', count(*), sum(revenue) FROM gross_revenue
UNION ALL SELECT 'product_units_rank', count(*), sum(units) FROM product_units_rank
UNION ALL SELECT 'customer_spend_rank', count(*), round(sum(spend), 2) FROM customer_spend_rank
UNION ALL SELECT 'top_countries_excl_home', count(*), round(sum(spend), 2) FROM top_countries_excl_home
UNION ALL SELECT 'avg_invoice_ticket', count(*), sum(avg_ticket) FROM avg_invoice_ticket
UNION ALL SELECT 'lines_per_invoice_stats', count(*), sum(avg_lines) FROM lines_per_invoice_stats
UNION ALL SELECT 'monthly_sales', count(*), round(sum(sales), 2) FROM monthly_sales
UNION ALL SELECT 'return_invoice_rate', count(*), sum(pct) FROM return_invoice_rate
UNION ALL SELECT 'top_customers_per_country', count(*), round(sum(spend), 2) FROM top_customers_per_country
UNION ALL SELECT 'product_revenue_with_dim', count(*), round(sum(revenue), 2) FROM product_revenue_with_dim
