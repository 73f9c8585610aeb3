WITH votes AS (
    SELECT color, log_time::DATE AS from_day,
           lead(log_time::DATE) OVER (PARTITION BY user_id ORDER BY log_time, partition_no, log_offset) AS until_day
    FROM {{valid_votes}}
), days AS (
    SELECT unnest(generate_series(min(from_day), max(from_day), INTERVAL 1 DAY))::DATE AS log_day FROM votes
), grid AS (
    SELECT log_day, unnest(['green', 'red', 'yellow']) AS color FROM days
), standings AS (
    SELECT log_day, grid.color, count(from_day) AS users
    FROM grid
    LEFT JOIN votes ON votes.color = grid.color AND from_day <= log_day AND coalesce(until_day > log_day, true)
    GROUP BY ALL
)
SELECT *, users - lag(users, 1, 0) OVER (PARTITION BY color ORDER BY log_day) AS net_change FROM standings
