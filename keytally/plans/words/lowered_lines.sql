-- DuckDB lower-cases letter by letter, so the dotted I and the final sigma are mapped beforehand.
SELECT partition_no, log_offset, msg_key,
       lower(regexp_replace(replace(msg_value, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS msg_value
FROM text_lines
