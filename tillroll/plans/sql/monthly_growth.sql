WITH months AS (
    SELECT [country] AS market, month, sum(amount) AS revenue
    FROM history_sales WHERE month IS NOT NULL GROUP BY ALL
)
SELECT now.market[1] AS country, strftime(now.month, '%Y-%m') AS year_month,
    now.revenue::DOUBLE AS revenue,
    now.revenue::DOUBLE / nullif(last_month.revenue, 0)::DOUBLE AS month_ratio,
    now.revenue::DOUBLE / nullif(last_year.revenue, 0)::DOUBLE AS year_ratio,
    sum(now.revenue) OVER (PARTITION BY now.market, year(now.month) ORDER BY now.month)::DOUBLE
        AS year_to_date
FROM months now
LEFT JOIN months last_month
    ON last_month.market = now.market AND last_month.month = now.month - INTERVAL 1 MONTH
LEFT JOIN months last_year
    ON last_year.market = now.market AND last_year.month = now.month - INTERVAL 1 YEAR
