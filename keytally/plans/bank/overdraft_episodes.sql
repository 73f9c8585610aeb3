-- The postings of one episode have the same number of non-negative balances before them.
WITH marked AS (
    SELECT *, count(*) FILTER (balance >= 0) OVER so_far AS island, lead(log_offset) OVER so_far AS next_offset
    FROM {{bank_balance_changelog}}
    WINDOW so_far AS (PARTITION BY account ORDER BY posting_count)
)
SELECT account, row_number() OVER (PARTITION BY account ORDER BY island) AS episode_no,
       min(log_offset) AS start_offset, last(next_offset ORDER BY posting_count) AS cleared_offset,
       count(*) AS posting_count, min(balance) AS lowest_balance
FROM marked
WHERE balance < 0
GROUP BY account, island
