WITH daily AS (
    SELECT stock_code, day, unit_price
    FROM history_sales
    WHERE stock_code IS NOT NULL AND day IS NOT NULL AND unit_price > 0
    GROUP BY stock_code, day, unit_price
    QUALIFY row_number() OVER (PARTITION BY stock_code, day ORDER BY count(*) DESC, unit_price) = 1
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY stock_code ORDER BY day)
        - row_number() OVER (PARTITION BY stock_code, unit_price ORDER BY day) AS run
    FROM daily
)
SELECT stock_code, min(day) AS valid_from,
    lead(min(day)) OVER (PARTITION BY stock_code ORDER BY min(day)) AS valid_to,
    unit_price, count(*) AS selling_days
FROM runs
GROUP BY stock_code, unit_price, run
