SELECT account, msg_value, count(*) AS copies, min(log_offset) AS first_offset, max(log_offset) AS last_offset,
       (sum(amount) - min(amount))::BIGINT AS excess_amount
FROM {{postings}}
GROUP BY account, msg_value
HAVING count(*) > 1
