SELECT page, count(*) AS views, count(*) FILTER (is_long) AS long_views, long_views / count(*) AS long_share,
       count(DISTINCT user_id) AS viewers, list_sort(list(duration))[(count(*) + 1) // 2] AS median_duration,
       max(duration) AS max_duration
FROM {{views}}
GROUP BY page
