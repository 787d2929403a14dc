WITH now AS (
    SELECT [stock_code] AS code, month, sum(quantity) AS u, sum(amount) AS r
    FROM history_sales WHERE month IS NOT NULL GROUP BY ALL
), earlier AS (
    SELECT code, (month + INTERVAL 1 MONTH)::DATE AS month, u AS u0, r AS r0 FROM now
)
SELECT strftime(month, '%Y-%m') AS year_month, sum(r0)::DOUBLE AS previous_revenue,
    sum(r)::DOUBLE AS revenue, sum(if(u IS NULL, r0, 0))::DOUBLE AS lost_revenue,
    sum(if(u0 IS NULL, r, 0))::DOUBLE AS gained_revenue,
    sum(u * r0::DOUBLE / u0) / nullif(sum(r0) FILTER (u > 0), 0)::DOUBLE AS volume_index,
    (sum(r) FILTER (u0 > 0))::DOUBLE / nullif(sum(u * r0::DOUBLE / u0), 0) AS price_index
FROM now FULL JOIN earlier USING (code, month)
GROUP BY month
HAVING count(u) > 0 AND count(u0) > 0
