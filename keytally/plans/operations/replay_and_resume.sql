WITH offered AS (
    SELECT partition_no, log_offset, make_timestamp(epoch_us(log_time)) < TIMESTAMP '2024-03-11' AS is_early,
           unnest([1, 2, 3, 4]) AS run_no
    FROM payment_transactions
), taken AS (
    SELECT run_no, partition_no,
           CASE WHEN run_no = 4 OR run_no = (CASE WHEN is_early THEN 1 ELSE 2 END) THEN log_offset END AS log_offset
    FROM offered
)
SELECT run_no, partition_no, count(log_offset) AS records, min(log_offset) AS first_offset, max(log_offset) AS last_offset
FROM taken
GROUP BY run_no, partition_no
