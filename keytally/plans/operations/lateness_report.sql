WITH measured AS (
    SELECT source, count(*) OVER (PARTITION BY source) AS source_records,
           epoch_us(max(log_time) OVER (PARTITION BY source, partition_no ORDER BY log_offset)) - epoch_us(log_time) AS us
    FROM {{all_records}}
)
SELECT source,
       CASE WHEN us = 0 THEN 'on_time' WHEN us <= 60e6 THEN 'within_1m' WHEN us <= 600e6 THEN 'within_10m'
            WHEN us <= 3600e6 THEN 'within_1h' WHEN us <= 86400e6 THEN 'within_1d' ELSE 'over_1d' END AS bucket,
       count(*) AS records, count(*) / max(source_records) AS share, max(us) AS max_lateness_us
FROM measured
GROUP BY source, bucket
