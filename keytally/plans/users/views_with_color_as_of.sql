WITH votes AS (
    SELECT user_id, log_time AS voted_at, last(color ORDER BY partition_no, log_offset) AS color
    FROM {{valid_votes}}
    GROUP BY user_id, log_time
)
SELECT partition_no, log_offset, seen.user_id, page, color, voted_at
FROM {{views}} seen ASOF LEFT JOIN votes ON seen.user_id = votes.user_id AND seen.log_time >= voted_at
