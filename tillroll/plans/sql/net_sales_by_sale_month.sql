WITH entries AS (
    SELECT year_month, 'sale' AS kind, amount FROM history_sales
    UNION ALL
    SELECT strftime(coalesce(sale_ts, return_ts), '%Y-%m'),
        if(sale_ts IS NULL, 'unmatched', 'refund'),
        (quantity * return_price)::VARCHAR::DECIMAL(28, 2)
    FROM return_to_sale_matching
)
SELECT year_month,
    sum(if(kind = 'sale', amount, 0))::DOUBLE AS sales,
    sum(if(kind = 'refund', amount, 0))::DOUBLE AS refunds,
    sum(if(kind = 'unmatched', amount, 0))::DOUBLE AS unmatched_refunds,
    sum(amount)::DOUBLE AS net_sales
FROM entries
GROUP BY year_month
