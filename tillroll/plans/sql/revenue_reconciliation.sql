WITH placed AS (
    SELECT 'customer_spend_rank' AS report, amount, r.spend IS NOT NULL AS shown
    FROM history_sales LEFT JOIN customer_spend_rank r USING (customer_id)
    UNION ALL
    SELECT 'top_countries_excl_home', amount, r.spend IS NOT NULL
    FROM history_sales LEFT JOIN top_countries_excl_home r USING (country)
    UNION ALL
    SELECT 'top_customers_per_country', amount, r.spend IS NOT NULL
    FROM history_sales s LEFT JOIN top_customers_per_country r
        ON s.country IS NOT DISTINCT FROM r.country AND s.customer_id = r.customer_id
    UNION ALL
    SELECT unnest(['monthly_sales', 'product_revenue_with_dim']), amount, true FROM history_sales
    UNION ALL
    SELECT unnest(['customer_spend_rank', 'top_countries_excl_home', 'top_customers_per_country',
        'monthly_sales', 'product_revenue_with_dim']), 0, true
)
SELECT report, (sum(amount) FILTER (shown))::DOUBLE AS reported,
    coalesce(sum(amount) FILTER (NOT shown), 0)::DOUBLE AS left_out,
    count(*) FILTER (NOT shown) AS left_out_lines, sum(amount)::DOUBLE AS revenue
FROM placed
GROUP BY report
