WITH compared AS (
    SELECT partition_no, log_offset, account, amount, count(*) OVER earlier AS n,
           sum(amount) OVER earlier AS total, sum(amount::HUGEINT * amount) OVER earlier AS squares
    FROM {{postings}}
    WINDOW earlier AS (
        PARTITION BY account ORDER BY log_offset, partition_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
), scaled AS (
    SELECT *, n * amount - total AS distance, n * squares - total * total AS spread FROM compared WHERE n >= 10
)
SELECT partition_no, log_offset, account, amount, n AS earlier_count, distance / sqrt(spread) AS z_score
FROM scaled
WHERE spread > 0 AND distance * distance > 16 * spread
