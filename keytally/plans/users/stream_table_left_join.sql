SELECT seen.partition_no, seen.log_offset, user_id, page, theme
FROM {{views}} seen LEFT JOIN {{latest_by_key}} USING (user_id)
