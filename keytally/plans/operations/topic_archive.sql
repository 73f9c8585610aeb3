SELECT source, log_time::DATE AS log_day, partition_no, count(*) AS records,
       min(log_offset) AS first_offset, max(log_offset) AS last_offset,
       count(*) - count(msg_key) AS null_keys, count(*) - count(msg_value) AS null_values,
       coalesce(sum(strlen(msg_value)), 0)::BIGINT AS value_bytes
FROM {{all_records}}
GROUP BY ALL
