SELECT page, reading AS view_count, page || '=' || reading AS line
FROM {{count_readings}}
QUALIFY row_number() OVER (PARTITION BY page ORDER BY log_offset DESC, partition_no DESC) = 1 AND reading IS NOT NULL
