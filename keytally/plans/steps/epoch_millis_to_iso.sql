WITH floored AS (SELECT *, date_trunc('millisecond', make_timestamp(epoch_us(log_time))) AS instant FROM bank_transactions)
SELECT partition_no, log_offset, epoch_ms(instant) AS epoch_millis,
       replace(strftime(instant, '%Y-%m-%dT%H:%M:%S.%gZ'), '.000Z', 'Z') AS time_text
FROM floored
