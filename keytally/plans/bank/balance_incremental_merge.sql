SELECT account,
       count(*) FILTER (log_time < TIMESTAMP '2024-03-11') AS old_count,
       coalesce(sum(amount) FILTER (log_time < TIMESTAMP '2024-03-11'), 0)::BIGINT AS old_balance,
       count(*) AS posting_count,
       sum(amount)::BIGINT AS balance,
       greatest(max(event_time), TIMESTAMP '1970-01-01') AS latest_time,
       CASE old_count WHEN 0 THEN 'inserted' WHEN posting_count THEN 'untouched' ELSE 'updated' END AS action
FROM {{postings}}
GROUP BY account
