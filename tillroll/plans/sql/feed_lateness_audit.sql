WITH delays AS (
    SELECT posted_at::DATE AS posted_date,
        floor((epoch_us(posted_at) - epoch_us(invoice_ts)) / 1e6)::BIGINT AS delay
    FROM all_rows_typed
    WHERE source = 'feed'
)
SELECT posted_date, deliveries, count(*) AS messages, count(*) - count(delay) AS undated,
    count(*) FILTER (delay < 0) AS early, count(*) FILTER (delay > 3600) AS over_hour,
    count(*) FILTER (delay > 86400) AS over_day, max(delay) AS max_delay_seconds
FROM delays
JOIN (SELECT posted_at::DATE AS posted_date, count(*) AS deliveries FROM invoice_feed GROUP BY ALL)
    USING (posted_date)
GROUP BY posted_date, deliveries
