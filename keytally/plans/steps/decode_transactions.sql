SELECT source, partition_no, log_offset, msg_key,
       CASE source WHEN 'bank_transactions' THEN amount_int ELSE amount_double END AS amount, event_time
FROM {{transaction_payloads}}
WHERE reason IS NULL OR reason = 'null_key'
