SELECT partition_no, log_offset, user_id AS msg_key, msg_value FROM {{vote_lines}}
