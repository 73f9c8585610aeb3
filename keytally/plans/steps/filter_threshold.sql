SELECT partition_no, log_offset, user_id, page, duration FROM {{views}} WHERE is_long
