SELECT partition_no, log_offset, string_split(msg_value, ',')[1] AS user_id, string_split(msg_value, ',')[2] AS color
FROM color_votes
