SELECT partition_no, log_offset, len(tokens)::INTEGER AS token_count,
       CASE WHEN len(tokens) = 0 THEN '' ELSE array_to_string(tokens, ' ') END AS tokens
FROM {{line_tokens}}
