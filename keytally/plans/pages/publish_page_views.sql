SELECT send_id, user_id AS msg_key, date_trunc('millisecond', make_timestamp(epoch_us(created_at))) AS log_time,
       json_object('userId', user_id, 'page', page, 'duration', coalesce(duration, 0))::VARCHAR AS msg_value
FROM view_outbox
WHERE user_id IS NOT NULL
