WITH parsed AS (
    SELECT *, CASE WHEN json_valid(msg_value) THEN msg_value::JSON END AS payload FROM page_views
), objects AS (
    SELECT *, payload ->> '$.duration' AS number FROM parsed WHERE json_type(payload) = 'OBJECT'
)
SELECT partition_no, log_offset, make_timestamp(epoch_us(log_time)) AS log_time, msg_key,
       CASE WHEN json_type(payload, '$.userId') = 'VARCHAR' THEN payload ->> '$.userId' END AS user_id,
       CASE WHEN json_type(payload, '$.page') = 'VARCHAR' THEN payload ->> '$.page' END AS page,
       coalesce(CASE WHEN regexp_full_match(number, '-?(0|[1-9]\d*)') THEN try_cast(number AS BIGINT)
                     WHEN regexp_full_match(number, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
                     THEN try_cast(trunc(try_cast(number AS DOUBLE)) AS BIGINT) END, 0) AS duration
FROM objects
