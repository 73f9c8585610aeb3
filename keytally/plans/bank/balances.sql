-- Each account's count, balance and latest time.
SELECT account, count(*) AS posting_count, sum(amount)::BIGINT AS balance,
       greatest(max(event_time), TIMESTAMP '1970-01-01') AS latest_time
FROM {{postings}}
GROUP BY account
