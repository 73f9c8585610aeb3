SELECT date_trunc('minute', log_time) AS window_start, window_start + INTERVAL 1 MINUTE AS window_end,
       page, count(*) AS views
FROM {{views}}
WHERE is_long
GROUP BY window_start, page
