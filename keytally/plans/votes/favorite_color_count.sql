SELECT color, count(*) FILTER (is_last) AS users, printf('%016X', users) AS value_hex
FROM {{valid_votes}}
GROUP BY color
