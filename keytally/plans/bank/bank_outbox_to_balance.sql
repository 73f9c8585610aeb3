SELECT account, count(*) AS posting_count, coalesce(sum(amount), 0)::BIGINT AS balance,
       replace(strftime(make_timestamp(greatest(max(epoch_us(created_at)), 0)), '%Y-%m-%dT%H:%M:%S.%gZ'), '.000Z', 'Z')
           AS latest_time
FROM (SELECT DISTINCT * FROM bank_outbox)
WHERE account IS NOT NULL
GROUP BY account
