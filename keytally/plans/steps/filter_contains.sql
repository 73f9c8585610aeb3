SELECT partition_no, log_offset, msg_key, msg_value FROM {{vote_lines}}
