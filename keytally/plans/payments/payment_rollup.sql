WITH placed AS (
    SELECT transaction_id, amount, unnest(['hour', 'day', 'all']) AS grain,
           unnest([date_trunc('hour', event_time), date_trunc('day', event_time)::TIMESTAMP, NULL]) AS period_start
    FROM {{payments}}
)
SELECT grain, period_start, count(*) AS payment_count, count(DISTINCT transaction_id) AS transaction_ids,
       sum(amount) AS sum_amount, avg(amount) AS avg_amount, min(amount) AS min_amount, max(amount) AS max_amount
FROM placed
GROUP BY grain, period_start
