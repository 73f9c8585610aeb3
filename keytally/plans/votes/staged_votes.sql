SELECT partition_no, log_offset, log_time, user_id, color FROM {{valid_votes}}
