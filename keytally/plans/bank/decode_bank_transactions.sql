SELECT partition_no, log_offset, msg_key AS account, holder_name, amount_int AS amount, event_time,
       coalesce(msg_key = holder_name, false) AS name_matches
FROM {{transaction_payloads}}
WHERE source = 'bank_transactions' AND (reason IS NULL OR reason = 'null_key')
