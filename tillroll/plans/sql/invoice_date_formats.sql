SELECT
    CASE WHEN invoice_date IS NULL THEN 'missing'
        WHEN invoice_ts IS NOT NULL THEN if(invoice_date LIKE '%/%', 'month_first', 'iso')
        WHEN regexp_full_match(invoice_date, '\d\d?/\d\d?/\d{4} ([01]?\d|2[0-3]):\d\d')
            AND year(try_strptime(invoice_date, '%d/%m/%Y %H:%M')) > 0 THEN 'day_first'
        WHEN regexp_full_match(invoice_date, '\d\d?/\d\d?/\d{4}|\d{4}-\d\d-\d\d')
            AND year(try_strptime(invoice_date, ['%m/%d/%Y', '%Y-%m-%d'])) > 0 THEN 'date_only'
        WHEN regexp_full_match(invoice_date, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d')
            AND year(try_strptime(invoice_date, '%Y-%m-%dT%H:%M:%S')) > 0 THEN 't_separator'
        ELSE 'unreadable' END AS date_format,
    count(*) AS line_count, min(invoice_ts) AS first_ts, max(invoice_ts) AS last_ts,
    min(invoice_date) AS example
FROM all_rows_typed
WHERE source = 'history'
GROUP BY ALL
