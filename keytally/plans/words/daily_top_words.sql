SELECT log_day,
       (row_number() OVER (PARTITION BY log_day ORDER BY count(*) DESC, word))::INTEGER AS rank_no,
       word, count(*) AS occurrences,
       count(*) / sum(count(*)) OVER (PARTITION BY log_day) AS share
FROM {{line_words}}
GROUP BY log_day, word
QUALIFY rank_no <= 20
