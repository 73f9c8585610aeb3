WITH seen(source, key, log_time) AS (
    SELECT 'text_lines', unnest(tokens), make_timestamp(epoch_us(log_time))
    FROM {{line_tokens}} JOIN text_lines USING (partition_no, log_offset)
    UNION ALL SELECT 'color_votes', user_id, log_time FROM {{valid_votes}}
    UNION ALL SELECT 'bank_transactions', account, log_time FROM {{postings}}
    UNION ALL SELECT 'payment_transactions', transaction_id, log_time FROM {{payments}}
    UNION ALL SELECT 'page_views', page, log_time FROM {{views}} WHERE is_long
), first_seen AS (
    SELECT source, key, min(log_time)::DATE AS log_day FROM seen GROUP BY source, key
)
SELECT DISTINCT source, log_day, count(*) OVER (PARTITION BY source, log_day) AS new_keys,
       count(*) OVER (PARTITION BY source ORDER BY log_day) AS keys
FROM first_seen
