SELECT DISTINCT page, log_time,
       count(*) OVER (PARTITION BY page ORDER BY epoch_us(log_time) RANGE 59999999 PRECEDING) AS views
FROM {{views}}
WHERE is_long
