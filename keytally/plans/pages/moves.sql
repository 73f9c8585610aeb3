-- Consecutive views of one user on different pages, at most 30 minutes apart.
SELECT partition_no, log_offset, log_time, lag(page) OVER by_user AS from_page, page AS to_page
FROM {{views}}
WHERE user_id IS NOT NULL
WINDOW by_user AS (PARTITION BY user_id ORDER BY log_time, partition_no, log_offset)
QUALIFY from_page <> to_page AND log_time <= lag(log_time) OVER by_user + INTERVAL 30 MINUTE
