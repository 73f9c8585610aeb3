-- The records that name a page. The user is the record's key.
SELECT partition_no, log_offset, log_time, msg_key AS user_id, page, duration, duration > 10 AS is_long
FROM {{decode_page_views}}
WHERE page IS NOT NULL
