SELECT posting.partition_no AS posting_partition, posting.log_offset AS posting_offset,
       seen.partition_no AS view_partition, seen.log_offset AS view_offset, account, amount, page
FROM {{postings}} posting
LEFT JOIN {{views}} seen
    ON user_id = account AND seen.log_time BETWEEN posting.log_time - INTERVAL 5 MINUTE AND posting.log_time
