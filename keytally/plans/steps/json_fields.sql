SELECT partition_no, log_offset, holder_name AS name_text,
       CASE WHEN amount_type IS NOT NULL THEN amount_int END AS amount_int,
       CASE WHEN amount_type IS NOT NULL THEN amount_double END AS amount_double,
       time_text
FROM {{transaction_payloads}}
WHERE source = 'bank_transactions' AND is_object
