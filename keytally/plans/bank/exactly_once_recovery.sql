SELECT account, posting_count AS updates, posting_count AS distinct_counts, posting_count AS highest_count, balance
FROM {{balances}}
