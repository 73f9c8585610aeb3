SELECT partition_no, log_offset, account, amount,
       count(*) OVER so_far AS posting_count,
       (sum(amount) OVER so_far)::BIGINT AS balance,
       greatest(max(event_time) OVER so_far, TIMESTAMP '1970-01-01') AS latest_time
FROM {{postings}}
WINDOW so_far AS (PARTITION BY account ORDER BY log_offset, partition_no)
