SELECT partition_no, log_offset, msg_key, unnest(tokens) AS msg_value, unnest(range(len(tokens)))::INTEGER AS value_no
FROM {{line_tokens}}
