WITH marked AS (
    SELECT *, coalesce(log_time > lag(log_time) OVER by_time + INTERVAL 30 MINUTE, true) AS opens
    FROM {{views}}
    WHERE user_id IS NOT NULL
    WINDOW by_time AS (PARTITION BY user_id ORDER BY log_time)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY log_time) AS session_no FROM marked
)
SELECT user_id, min(log_time) AS session_start, max(log_time) AS session_end,
       count(*) AS views, count(*) FILTER (is_long) AS long_views
FROM numbered
GROUP BY user_id, session_no
