SELECT user_id, color, balance, last_viewed, coalesce(view_count, 0) AS views
FROM {{staged_topic}}
FULL JOIN (SELECT account AS user_id, balance FROM {{balances}}) USING (user_id)
FULL JOIN (
    SELECT user_id, max(log_time) AS last_viewed, count(*) AS view_count
    FROM {{views}} WHERE user_id IS NOT NULL GROUP BY user_id
) USING (user_id)
