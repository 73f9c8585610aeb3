-- The keyed records that hold a count or a deletion, each once.
WITH unsigned AS (
    SELECT DISTINCT msg_key AS page, log_offset, partition_no, make_timestamp(epoch_us(log_time))::DATE AS log_day,
           try_cast('0x' || hex(msg_value) AS UBIGINT)::HUGEINT AS bits
    FROM count_records
    WHERE msg_key IS NOT NULL AND (msg_value IS NULL OR octet_length(msg_value) = 8)
)
SELECT *, (CASE WHEN bits >= 9223372036854775808 THEN bits - 18446744073709551616 ELSE bits END)::BIGINT AS reading
FROM unsigned
