SELECT lag(number) OVER (ORDER BY number) + 1 AS first_missing, number - 1 AS last_missing,
    last_missing - first_missing + 1 AS missing
FROM (SELECT try_cast(regexp_extract(invoice_no, '^ *C?(\d{1,18}) *$', 1) AS BIGINT) AS number FROM invoice_lines)
QUALIFY missing > 0
