-- The lines that have a comma, with their first two fields.
SELECT partition_no, log_offset, make_timestamp(epoch_us(log_time)) AS log_time, msg_key, msg_value,
       split_part(msg_value, ',', 1) AS user_id, split_part(msg_value, ',', 2) AS color
FROM color_votes
WHERE contains(msg_value, ',')
