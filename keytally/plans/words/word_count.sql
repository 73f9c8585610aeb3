SELECT word, count(*) AS occurrences, printf('%016X', count(*)) AS value_hex
FROM (SELECT unnest(tokens) AS word FROM {{line_tokens}})
GROUP BY word
