SELECT partition_no, log_offset, user_id AS msg_key, color AS msg_value FROM {{valid_votes}}
