SELECT msg_key AS user_id, msg_value AS theme, partition_no, log_offset, make_timestamp(epoch_us(log_time)) AS log_time
FROM user_themes
WHERE msg_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY msg_key ORDER BY log_offset DESC, partition_no DESC) = 1
    AND msg_value IS NOT NULL
