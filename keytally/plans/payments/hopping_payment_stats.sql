WITH placed AS (
    SELECT amount, time_bucket(INTERVAL 15 MINUTE, event_time) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM {{payments}}
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS payment_count,
       sum(amount) AS sum_amount, avg(amount) AS avg_amount, min(amount) AS min_amount, max(amount) AS max_amount
FROM placed
GROUP BY window_start
