-- The votes for an allowed colour, each with the same user's previous colour.
SELECT *, lag(color) OVER by_user AS previous_color, lead(color) OVER by_user IS NULL AS is_last
FROM {{vote_lines}}
WHERE color IN ('green', 'red', 'yellow')
WINDOW by_user AS (PARTITION BY user_id ORDER BY log_time, partition_no, log_offset)
