WITH checked AS (
    SELECT source, partition_no, log_offset, msg_key, msg_value, reason FROM {{transaction_payloads}}
    UNION ALL
    SELECT 'text_lines', partition_no, log_offset, msg_key, msg_value, CASE WHEN msg_value IS NULL THEN 'null_value' END
    FROM text_lines
    UNION ALL
    SELECT 'color_votes', partition_no, log_offset, msg_key, msg_value,
           CASE WHEN msg_value IS NULL THEN 'null_value' WHEN NOT contains(msg_value, ',') THEN 'no_comma'
                WHEN split_part(msg_value, ',', 2) = '' THEN 'no_color' END
    FROM color_votes
    UNION ALL
    SELECT 'page_views', partition_no, log_offset, page_views.msg_key, msg_value,
           CASE WHEN msg_value IS NULL THEN 'null_value' WHEN duration IS NULL THEN 'not_object'
                WHEN page IS NULL THEN 'no_page' END
    FROM page_views LEFT JOIN {{decode_page_views}} USING (partition_no, log_offset)
)
SELECT * FROM checked WHERE reason IS NOT NULL
