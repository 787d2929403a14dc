SELECT decile, count(*) AS customers, sum(spent)::DOUBLE AS spend, min(spent)::DOUBLE AS min_spend,
    max(spent)::DOUBLE AS max_spend,
    sum(sum(spent)) OVER (ORDER BY decile)::DOUBLE / nullif(sum(sum(spent)) OVER (), 0)::DOUBLE
        AS cumulative_share
FROM (
    SELECT sum(amount) AS spent,
        (1 + 10 * (row_number() OVER (ORDER BY spent DESC, customer_id) - 1) // count(*) OVER ())::INTEGER
            AS decile
    FROM history_sales
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
GROUP BY decile
