-- The closed form of the fold: a view's weight shrinks by 0.9 with every later view.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY log_offset, partition_no) AS view_no,
           count(*) OVER (PARTITION BY user_id) AS all_views
    FROM {{views}}
    WHERE user_id IS NOT NULL
), streaks AS (
    SELECT *, view_no - max(CASE WHEN is_long THEN 0 ELSE view_no END) OVER so_far AS streak
    FROM numbered
    WINDOW so_far AS (PARTITION BY user_id ORDER BY view_no)
)
SELECT user_id, count(*) AS views, sum(pow(0.9, all_views - view_no) * duration * 0.1) AS smoothed_duration,
       arg_max(streak, view_no) AS current_streak, max(streak) AS longest_streak
FROM streaks
GROUP BY user_id
