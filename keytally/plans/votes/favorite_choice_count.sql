WITH votes AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY log_time DESC, partition_no DESC, log_offset DESC) AS age
    FROM {{vote_lines}}
    WHERE color <> ''
)
SELECT color AS choice, count(*) AS votes, count(DISTINCT user_id) AS ever_users, count(*) FILTER (age = 1) AS users
FROM votes
GROUP BY color
