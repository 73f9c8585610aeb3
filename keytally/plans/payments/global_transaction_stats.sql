SELECT count(*) AS payment_count, sum(amount) AS sum_amount, avg(amount) AS avg_amount,
       min(amount) AS min_amount, max(amount) AS max_amount,
       max(greatest(event_time, TIMESTAMP '1970-01-01')) AS latest_time
FROM {{payments}}
