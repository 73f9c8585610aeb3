WITH steps AS (
    SELECT *, lag(reading) OVER by_page AS earlier, count(reading) OVER by_page = 1 AS is_first
    FROM {{count_readings}}
    WHERE reading IS NULL OR reading >= 0
    WINDOW by_page AS (PARTITION BY page ORDER BY log_offset, partition_no)
)
SELECT page, log_day, count(*) AS readings,
       count(*) FILTER (NOT is_first AND coalesce(reading < earlier, true)) AS restarts,
       sum(CASE WHEN is_first THEN 0 WHEN reading >= earlier THEN reading - earlier ELSE reading END)::BIGINT AS increase
FROM steps
WHERE reading IS NOT NULL
GROUP BY page, log_day
