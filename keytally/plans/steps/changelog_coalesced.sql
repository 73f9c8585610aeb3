WITH occurrences AS (
    SELECT make_timestamp(epoch_us(log_time)) >= TIMESTAMP '2024-03-11' AS second_flush, unnest(tokens) AS word
    FROM {{line_tokens}} JOIN text_lines USING (partition_no, log_offset)
)
SELECT word, (row_number() OVER flushes)::INTEGER AS update_no, (sum(count(*)) OVER flushes)::BIGINT AS occurrences
FROM occurrences
GROUP BY word, second_flush
WINDOW flushes AS (PARTITION BY word ORDER BY second_flush)
