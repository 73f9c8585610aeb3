SELECT account, count(*) AS posting_count, sum(amount)::BIGINT AS sum_amount, avg(amount) AS avg_amount,
       min(amount) AS min_amount, max(amount) AS max_amount, stddev_pop(amount) AS stddev_amount,
       min(event_time) AS first_time, max(event_time) AS latest_time
FROM {{postings}}
GROUP BY account
