WITH starts AS (
    SELECT * REPLACE (make_timestamp(epoch_us(log_time)) AS log_time)
    FROM user_themes
    WHERE msg_key IS NOT NULL
    WINDOW by_key AS (PARTITION BY msg_key ORDER BY log_offset, partition_no)
    QUALIFY row_number() OVER by_key = 1 OR msg_value IS DISTINCT FROM lag(msg_value) OVER by_key
)
SELECT msg_key AS user_id, count(msg_value) OVER runs AS version_no, msg_value AS theme,
       log_offset AS from_offset, lead(log_offset) OVER runs AS to_offset,
       log_time AS valid_from, lead(log_time) OVER runs AS valid_to,
       CASE WHEN to_offset IS NULL THEN 'open' WHEN lead(msg_value) OVER runs IS NULL THEN 'delete'
            ELSE 'change' END AS ended_by
FROM starts
WINDOW runs AS (PARTITION BY msg_key ORDER BY log_offset, partition_no)
QUALIFY msg_value IS NOT NULL
