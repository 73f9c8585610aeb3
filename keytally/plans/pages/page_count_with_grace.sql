WITH clocks AS (
    SELECT partition_no, log_offset, make_timestamp(max(epoch_us(log_time)) OVER earlier) AS clock
    FROM page_views
    WINDOW earlier AS (PARTITION BY partition_no ORDER BY log_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), checked AS (
    SELECT date_trunc('minute', log_time) AS window_start, page,
           coalesce(clock >= window_start + INTERVAL 11 MINUTE, false) AS is_late
    FROM {{views}} JOIN clocks USING (partition_no, log_offset)
    WHERE is_long
)
SELECT window_start, page, count(*) FILTER (NOT is_late) AS views, count(*) FILTER (is_late) AS late_views
FROM checked
GROUP BY window_start, page
