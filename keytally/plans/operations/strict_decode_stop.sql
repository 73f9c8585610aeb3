WITH marked AS (
    SELECT *, reason IN ('not_object', 'no_amount', 'bad_time') AS is_fatal FROM {{transaction_payloads}}
), stopped AS (
    SELECT *, min(log_offset) FILTER (is_fatal) OVER (PARTITION BY source, partition_no) AS stop_offset FROM marked
)
SELECT source, partition_no, count(*) FILTER (is_fatal) AS fatal_records, stop_offset,
       count(*) FILTER (stop_offset IS NULL OR log_offset < stop_offset) AS records_before,
       count(*) FILTER (log_offset >= stop_offset) AS records_blocked
FROM stopped
GROUP BY source, partition_no, stop_offset
