WITH moments AS (
    SELECT account, log_time AS idle_since, lead(log_time) OVER by_time AS resumed_at,
           (sum(sum(amount)) OVER by_time)::BIGINT AS balance, max(log_time) OVER () AS stream_time
    FROM {{postings}}
    GROUP BY account, log_time
    WINDOW by_time AS (PARTITION BY account ORDER BY log_time)
)
SELECT * EXCLUDE (stream_time) FROM moments WHERE coalesce(resumed_at, stream_time) > idle_since + INTERVAL 24 HOUR
