-- The squared Mahalanobis distance is the sum of squares of three successive, standardised residuals.
WITH invoices AS (
    SELECT invoice_no, count(*) AS sale_count, sum(quantity)::BIGINT AS units, sum(amount)::DOUBLE AS ticket
    FROM history_sales
    WHERE invoice_no IS NOT NULL
    GROUP BY invoice_no
    HAVING ticket > 0
), centred AS (
    SELECT *, ln(sale_count) - avg(ln(sale_count)) OVER () AS x, ln(units) - avg(ln(units)) OVER () AS y,
        ln(ticket) - avg(ln(ticket)) OVER () AS z
    FROM invoices
), without_x AS (
    SELECT * REPLACE (y - x * regr_slope(y, x) OVER () AS y, z - x * regr_slope(z, x) OVER () AS z)
    FROM centred
), without_y AS (
    SELECT * REPLACE (z - y * sum(z * y) OVER () / nullif(sum(y * y) OVER (), 0) AS z) FROM without_x
), spread AS (
    SELECT *, avg(x * x) OVER () AS xx, avg(y * y) OVER () AS yy, avg(z * z) OVER () AS zz FROM without_y
)
SELECT invoice_no, sale_count, units, ticket,
    CASE WHEN least(xx, yy, zz) > 1e-12 THEN x * x / xx + y * y / yy + z * z / zz END AS score
FROM spread
