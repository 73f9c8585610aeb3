WITH records AS (SELECT * REPLACE (make_timestamp(epoch_us(log_time)) AS log_time) FROM user_themes)
SELECT * FROM records
WHERE msg_key IS NOT NULL
QUALIFY log_offset = max(log_offset) OVER (PARTITION BY partition_no, msg_key)
    AND (msg_value IS NOT NULL OR log_time >= (SELECT max(log_time) FROM records) - INTERVAL 24 HOUR)
