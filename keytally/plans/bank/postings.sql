-- The bank records that count towards a balance.
SELECT partition_no, log_offset, log_time, msg_key AS account, msg_value, holder_name, amount_int AS amount, event_time
FROM {{transaction_payloads}}
WHERE source = 'bank_transactions' AND reason IS NULL
