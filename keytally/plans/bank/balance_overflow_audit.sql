WITH wrong AS (
    SELECT account, min(log_offset) AS first_offset, count(*) AS wrong_updates
    FROM {{bank_balance_changelog}}
    WHERE balance NOT BETWEEN -2147483648 AND 2147483647
    GROUP BY account
)
SELECT wrong.*, balance, (((balance + 2147483648) & 4294967295) - 2147483648)::INTEGER AS wrapped_balance
FROM wrong JOIN {{balances}} USING (account)
