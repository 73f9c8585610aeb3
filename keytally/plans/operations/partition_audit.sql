WITH marked AS (
    SELECT *, log_offset - lag(log_offset) OVER (PARTITION BY source, partition_no ORDER BY log_offset) - 1 AS missing,
           count(msg_key) OVER (PARTITION BY source, partition_no, msg_key) AS key_records
    FROM {{all_records}}
)
SELECT source, partition_no, count(*) AS records, min(log_offset) AS first_offset, max(log_offset) AS last_offset,
       count(*) FILTER (missing > 0) AS gaps, coalesce(max(missing), 0) AS widest_gap,
       count(DISTINCT msg_key) AS distinct_keys, first(msg_key ORDER BY key_records DESC, msg_key) AS top_key,
       max(key_records) AS top_key_records
FROM marked
GROUP BY source, partition_no
