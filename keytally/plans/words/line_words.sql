-- One row per occurrence of a non-empty word.
SELECT make_timestamp(epoch_us(log_time))::DATE AS log_day,
       unnest(regexp_extract_all(lower(replace(msg_value, 'İ', 'i' || chr(775))), '[a-z0-9_]+')) AS word
FROM text_lines
