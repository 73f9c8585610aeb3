WITH split AS (
    SELECT *, regexp_extract(
        time_text,
        '^(\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,9})?)(?:Z|([+-])((?:0\d|1[0-7]):[0-5]\d|18:00))?$',
        ['clock', 'sign', 'shift']
    ) AS parts
    FROM {{transaction_payloads}}
    WHERE source = 'bank_transactions' AND msg_key IS NOT NULL
), timed AS (
    SELECT *,
           coalesce(try_cast(parts.shift[1:2] AS INTEGER) * 60 + try_cast(parts.shift[4:5] AS INTEGER), 0) AS minutes,
           CASE WHEN reason IS NULL OR reason = 'bad_time'
                THEN try_cast(left(parts.clock, 23) AS TIMESTAMP) - to_minutes(if(parts.sign = '-', -minutes, minutes))
           END AS booked_at
    FROM split
)
SELECT msg_key AS account,
       coalesce(sum(amount_int) FILTER (reason IS NULL), 0)::BIGINT AS old_balance,
       count(booked_at) FILTER (reason IS NOT NULL) AS recovered,
       count(booked_at) AS posting_count,
       coalesce(sum(amount_int) FILTER (booked_at IS NOT NULL), 0)::BIGINT AS balance,
       CASE WHEN posting_count > 0 THEN greatest(max(booked_at), TIMESTAMP '1970-01-01') END AS latest_time,
       count(*) - posting_count AS still_rejected
FROM timed
GROUP BY msg_key
