WITH counts AS (SELECT log_day, word, count(*) AS n FROM {{line_words}} GROUP BY ALL)
SELECT today.log_day, today.word, today.n AS occurrences, coalesce(earlier.n, 0) AS previous_occurrences,
       today.n / (coalesce(earlier.n, 0) + 1) AS growth
FROM counts today
LEFT JOIN counts earlier ON earlier.word = today.word AND earlier.log_day = today.log_day - 1
WHERE today.n >= 5 AND growth >= 3 AND today.log_day - 1 IN (SELECT log_day FROM counts)
