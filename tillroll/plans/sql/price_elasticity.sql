SELECT stock_code, count(*) AS sale_count, regr_slope(ln(quantity), ln(unit_price)) AS elasticity,
    regr_intercept(ln(quantity), ln(unit_price)) AS intercept,
    corr(ln(quantity), ln(unit_price)) ** 2 AS r_squared
FROM history_sales
WHERE stock_code IS NOT NULL AND unit_price > 0
GROUP BY stock_code
HAVING sale_count >= 30 AND count(DISTINCT unit_price) >= 3 AND count(DISTINCT quantity) >= 2
