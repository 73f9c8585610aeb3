SELECT DISTINCT send_id, account AS msg_key,
       json_object(
           'name', account,
           'amount', amount,
           'time', replace(strftime(make_timestamp(epoch_us(created_at)), '%Y-%m-%dT%H:%M:%S.%gZ'), '.000Z', 'Z')
       )::VARCHAR AS msg_value
FROM bank_outbox
