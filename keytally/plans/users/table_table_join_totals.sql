SELECT theme, count(*) AS accounts, sum(posting_count)::BIGINT AS posting_count, sum(balance)::BIGINT AS balance
FROM {{balances}} LEFT JOIN {{latest_by_key}} ON account = user_id
GROUP BY theme
