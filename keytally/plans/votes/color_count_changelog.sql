WITH changes AS (SELECT * FROM {{valid_votes}} WHERE color IS DISTINCT FROM previous_color), deltas AS (
    SELECT log_time, partition_no, log_offset, user_id, color, 1 AS delta FROM changes
    UNION ALL
    SELECT log_time, partition_no, log_offset, user_id, previous_color, -1 FROM changes WHERE previous_color IS NOT NULL
)
SELECT partition_no, log_offset, color, user_id, delta,
       (sum(delta) OVER (PARTITION BY color ORDER BY log_time, partition_no, log_offset))::BIGINT AS users
FROM deltas
