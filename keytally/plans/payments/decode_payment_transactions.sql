SELECT partition_no, log_offset, msg_key AS transaction_id, amount_double AS amount,
       epoch_ms(event_time) AS epoch_millis,
       replace(strftime(event_time, '%Y-%m-%dT%H:%M:%S.%gZ'), '.000Z', 'Z') AS time_text
FROM {{transaction_payloads}}
WHERE source = 'payment_transactions' AND (reason IS NULL OR reason = 'null_key')
