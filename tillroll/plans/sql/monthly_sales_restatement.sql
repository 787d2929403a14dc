SELECT year_month, sum(old)::DOUBLE AS published, sum(new)::DOUBLE AS corrected,
    sum(late)::DOUBLE AS from_feed, sum(new + late)::DOUBLE AS restated,
    sum(new + late - old)::DOUBLE AS difference, sum(new + late - old) != 0 AS changed
FROM (
    SELECT year_month, amount AS old, 0 AS new, 0 AS late FROM history_sales
    UNION ALL SELECT year_month, 0, amount, 0 FROM corrected_lines WHERE quantity > 0
    UNION ALL SELECT year_month, 0, 0, amount FROM feed_lines WHERE quantity > 0
)
GROUP BY year_month
