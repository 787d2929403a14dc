SELECT invoice_no, correction_id, count(*) AS line_count, coalesce(sum(amount), 0)::DOUBLE AS net_total
FROM corrected_lines
GROUP BY invoice_no, correction_id
