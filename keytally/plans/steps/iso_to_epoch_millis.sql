SELECT partition_no, log_offset, time_text, epoch_ms(event_time) AS epoch_millis
FROM {{transaction_payloads}}
WHERE source = 'bank_transactions' AND is_object
