WITH counts AS (
    SELECT date_trunc('hour', log_time) AS hour_start, page, count(*) AS views
    FROM {{views}} WHERE is_long GROUP BY ALL
)
SELECT hour_start, (row_number() OVER (PARTITION BY hour_start ORDER BY views DESC, page))::INTEGER AS rank_no,
       page, views
FROM counts
QUALIFY rank_no <= 3
