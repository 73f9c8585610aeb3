WITH RECURSIVE postings AS {{postings}}, balances AS (
    SELECT account, sum(amount)::BIGINT AS balance FROM postings GROUP BY account
), named AS (
    SELECT DISTINCT account, holder_name FROM postings WHERE account <> '' AND holder_name <> ''
), links AS (
    SELECT unnest([account, holder_name]) AS source, unnest([holder_name, account]) AS target FROM named
), reached(account, node) AS (
    SELECT account, account FROM balances
    UNION
    SELECT account, target FROM reached JOIN links ON source = node
), ids AS (
    SELECT node AS account, min(reached.account) AS group_id FROM reached GROUP BY node
)
SELECT account, group_id, count(*) OVER (PARTITION BY group_id) AS group_accounts, balance,
       (sum(balance) OVER (PARTITION BY group_id))::BIGINT AS group_balance
FROM balances JOIN ids USING (account)
