WITH days AS (
    SELECT account, event_time::DATE AS posting_day, count(*) AS posting_count,
           sum(greatest(amount, 0))::BIGINT AS deposits, (-sum(least(amount, 0)))::BIGINT AS withdrawals
    FROM {{postings}}
    GROUP BY ALL
), opened AS (
    SELECT *, coalesce(sum(deposits - withdrawals) OVER earlier, 0)::BIGINT AS opening_balance
    FROM days
    WINDOW earlier AS (PARTITION BY account ORDER BY posting_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT *, opening_balance + deposits - withdrawals AS closing_balance FROM opened
