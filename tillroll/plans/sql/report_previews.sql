SELECT report, position::INTEGER AS position, entity, detail, value::DOUBLE AS value
FROM (
    SELECT 'product_units_rank' AS report, 5 AS shown,
        row_number() OVER (ORDER BY units DESC, stock_code NULLS FIRST, description NULLS FIRST) AS position,
        stock_code AS entity, description AS detail, units AS value
    FROM product_units_rank
    UNION ALL
    SELECT 'customer_spend_rank', 5, row_number() OVER (ORDER BY spend DESC, customer_id),
        customer_id::VARCHAR, NULL, spend
    FROM customer_spend_rank
    UNION ALL
    SELECT 'monthly_sales', 5, row_number() OVER (ORDER BY sales DESC, year_month NULLS FIRST),
        year_month, NULL, sales
    FROM monthly_sales
    UNION ALL
    SELECT 'product_revenue_with_dim', 5, row_number() OVER (ORDER BY revenue DESC, stock_code NULLS FIRST),
        stock_code, NULL, revenue
    FROM product_revenue_with_dim
    UNION ALL
    SELECT 'top_customers_per_country', 15, row_number() OVER (ORDER BY country NULLS FIRST, rank),
        customer_id::VARCHAR, country, spend
    FROM top_customers_per_country
)
WHERE position <= shown
