WITH first_load AS (
    SELECT msg_key AS user_id, msg_value AS old_theme
    FROM user_themes
    WHERE msg_key IS NOT NULL AND make_timestamp(epoch_us(log_time)) < TIMESTAMP '2024-03-11'
    QUALIFY row_number() OVER (PARTITION BY msg_key ORDER BY log_offset DESC, partition_no DESC) = 1
        AND msg_value IS NOT NULL
)
SELECT user_id, old_theme, theme AS new_theme,
       CASE WHEN old_theme IS NULL THEN 'inserted' WHEN theme IS NULL THEN 'deleted'
            WHEN old_theme = theme THEN 'unchanged' ELSE 'updated' END AS action
FROM first_load FULL JOIN {{latest_by_key}} USING (user_id)
