SELECT partition_no, log_offset, transaction_id,
       count(*) OVER so_far AS payment_count,
       sum(amount) OVER so_far AS sum_amount,
       avg(amount) OVER so_far AS avg_amount,
       greatest(max(amount) OVER so_far, 0) AS max_amount,
       least(min(amount) OVER so_far, 0) AS min_amount,
       greatest(max(event_time) OVER so_far, TIMESTAMP '1970-01-01') AS latest_time
FROM {{payments}}
WINDOW so_far AS (PARTITION BY transaction_id ORDER BY log_offset, partition_no)
