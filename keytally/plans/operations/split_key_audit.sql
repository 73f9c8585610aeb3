WITH records AS (
    SELECT source, partition_no, msg_key FROM {{all_records}} WHERE source NOT IN ('text_lines', 'color_votes')
    UNION ALL
    SELECT 'user_themes', partition_no, msg_key FROM user_themes
), weighed AS (
    SELECT *, count(*) OVER (PARTITION BY source, msg_key, partition_no) AS in_partition
    FROM records
    WHERE msg_key IS NOT NULL
)
SELECT source, msg_key, count(DISTINCT partition_no) AS partitions,
       first(partition_no ORDER BY in_partition DESC, partition_no) AS home_partition,
       count(*) AS records, count(*) - max(in_partition) AS stray_records
FROM weighed
GROUP BY source, msg_key
HAVING partitions > 1
