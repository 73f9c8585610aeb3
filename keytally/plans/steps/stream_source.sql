SELECT * REPLACE (make_timestamp(epoch_us(log_time)) AS log_time) FROM text_lines
