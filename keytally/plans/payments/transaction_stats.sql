SELECT transaction_id, count(*) AS payment_count, sum(amount) AS sum_amount, avg(amount) AS avg_amount,
       greatest(max(amount), 0) AS max_amount, least(min(amount), 0) AS min_amount,
       greatest(max(event_time), TIMESTAMP '1970-01-01') AS latest_time
FROM {{payments}}
GROUP BY transaction_id
