SELECT coalesce(previous_color, 'none') AS from_color, color AS to_color, count(*) AS votes,
       count(DISTINCT user_id) AS users, count(*) / sum(count(*)) OVER (PARTITION BY previous_color) AS share
FROM {{valid_votes}}
GROUP BY previous_color, color
