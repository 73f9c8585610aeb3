SELECT log_day AS flush_day, word, count(*) AS added,
       (sum(count(*)) OVER (PARTITION BY word ORDER BY log_day))::BIGINT AS occurrences
FROM {{line_words}}
GROUP BY log_day, word
