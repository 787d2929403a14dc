SELECT is_return, count(*) AS line_count, coalesce(sum(quantity), 0)::BIGINT AS units,
    coalesce(sum(amount), 0)::DOUBLE AS total
FROM history_lines
GROUP BY is_return
