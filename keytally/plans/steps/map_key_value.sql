SELECT partition_no, log_offset, page AS msg_key, '0' AS msg_value FROM {{views}} WHERE is_long
