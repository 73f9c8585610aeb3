-- Each line split at its separators, after those at its end have been cut off.
WITH trimmed AS (
    SELECT *, regexp_replace(msg_value, '[^a-z0-9_]+$', '') AS body FROM {{lowered_lines}}
)
SELECT partition_no, log_offset, msg_key,
       CASE WHEN body = '' AND msg_value <> '' THEN [] ELSE regexp_split_to_array(body, '[^a-z0-9_]+') END AS tokens
FROM trimmed
