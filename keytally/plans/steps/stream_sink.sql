SELECT partition_no, log_offset, make_timestamp(epoch_us(log_time)) AS log_time, msg_key, msg_value FROM user_themes
