-- The records of the five input topics.
SELECT * REPLACE (make_timestamp(epoch_us(log_time)) AS log_time)
FROM (
    SELECT 'text_lines' AS source, * FROM text_lines
    UNION ALL SELECT 'color_votes', * FROM color_votes
    UNION ALL SELECT 'bank_transactions', * FROM bank_transactions
    UNION ALL SELECT 'payment_transactions', * FROM payment_transactions
    UNION ALL SELECT 'page_views', * FROM page_views
)
