-- Every raw row of the history, the feed (each message once) and the corrections, with typed values.
WITH raw AS (
    SELECT 'history' AS source, * FROM invoice_lines
    UNION ALL BY NAME SELECT DISTINCT 'feed' AS source, * FROM invoice_feed
    UNION ALL BY NAME SELECT 'corrections' AS source, * FROM invoice_corrections
), parsed AS (
    SELECT *,
        list_transform([quantity, unit_price, customer_id], lambda text: try_cast(regexp_extract(
            text, '^[[:space:]]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[[:space:]]*$', 1
        ) AS DOUBLE)) AS numbers,
        CASE
            WHEN regexp_full_match(invoice_date, '\d\d?/\d\d?/\d{4} ([01]?\d|2[0-3]):\d\d')
                THEN try_strptime(invoice_date, '%m/%d/%Y %H:%M')
            WHEN regexp_full_match(invoice_date, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:[0-5]\d')
                THEN try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S')
        END AS moment
    FROM raw
)
SELECT * EXCLUDE (numbers, moment),
    try_cast(trunc(numbers[1]) AS INTEGER) AS units,
    CASE WHEN isfinite(numbers[2]) THEN numbers[2] END AS price,
    try_cast(trunc(numbers[3]) AS BIGINT) AS customer,
    CASE WHEN year(moment) > 0 THEN moment END AS invoice_ts,
    try_cast((units * price)::VARCHAR AS DECIMAL(28, 2)) AS amount
FROM parsed
