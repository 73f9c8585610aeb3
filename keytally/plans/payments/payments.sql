-- The payment records that count towards the statistics.
SELECT partition_no, log_offset, log_time, msg_key AS transaction_id, amount_double AS amount, event_time
FROM {{transaction_payloads}}
WHERE source = 'payment_transactions' AND reason IS NULL
