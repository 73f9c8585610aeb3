WITH votes AS {{valid_votes}}, at_handover AS (
    SELECT color FROM votes
    WHERE log_time < TIMESTAMP '2024-03-11'
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY log_time DESC, partition_no DESC, log_offset DESC) = 1
)
SELECT color,
       (SELECT count(*) FROM at_handover WHERE at_handover.color = votes.color) AS users_at_handover,
       count(*) FILTER (is_last) AS users_now
FROM votes
GROUP BY color
