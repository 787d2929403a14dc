WITH winners AS (
    SELECT invoice_no, max(correction_id) AS correction_id FROM invoice_corrections GROUP BY ALL
)
SELECT * FROM history_lines ANTI JOIN winners USING (invoice_no)
UNION ALL
SELECT * FROM all_lines_cleaned SEMI JOIN winners USING (invoice_no, correction_id) WHERE NOT is_void
