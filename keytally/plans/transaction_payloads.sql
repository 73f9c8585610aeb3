-- The records of both transaction topics with their decoded payload and the reason, if any, to reject them.
WITH records AS (
    SELECT 'bank_transactions' AS source, * FROM bank_transactions
    UNION ALL
    SELECT 'payment_transactions', * FROM payment_transactions
), parsed AS (
    SELECT *, CASE WHEN json_valid(msg_value) THEN msg_value::JSON END AS payload FROM records
), fields AS (
    SELECT *,
           coalesce(json_type(payload) = 'OBJECT', false) AS is_object,
           json_type(payload, '$.amount') AS amount_type,
           payload ->> '$.amount' AS amount_text,
           CASE WHEN json_type(payload, '$.name') = 'VARCHAR' THEN payload ->> '$.name' END AS holder_name,
           CASE WHEN json_type(payload, '$.time') = 'VARCHAR' THEN payload ->> '$.time' END AS time_text
    FROM parsed
), typed AS (
    SELECT *,
           CASE WHEN amount_type = 'BOOLEAN' AND amount_text = 'true' THEN 1
                WHEN regexp_full_match(amount_text, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
                     AND isfinite(try_cast(amount_text AS DOUBLE)) THEN try_cast(amount_text AS DOUBLE)
                ELSE 0 END AS amount_double,
           CASE WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?Z')
                THEN try_cast(left(rtrim(time_text, 'Z'), 23) AS TIMESTAMP) END AS event_time
    FROM fields
)
SELECT source, partition_no, log_offset, make_timestamp(epoch_us(log_time)) AS log_time, msg_key, msg_value,
       is_object, amount_type, holder_name, time_text, event_time, amount_double,
       trunc(greatest(least(amount_double, 2147483647), -2147483648))::INTEGER AS amount_int,
       CASE WHEN msg_value IS NULL THEN 'null_value'
            WHEN NOT is_object THEN 'not_object'
            WHEN amount_type IS NULL THEN 'no_amount'
            WHEN event_time IS NULL THEN 'bad_time'
            WHEN msg_key IS NULL THEN 'null_key' END AS reason
FROM typed
