-- The state is [accepted, refused, balance]; every further element of the list holds one amount.
WITH folded AS (
    SELECT account,
           list_reduce(
               list_prepend([0, 0, 0]::BIGINT[], list([amount::BIGINT] ORDER BY log_offset, partition_no)),
               lambda state, posting: CASE WHEN state[3] + posting[1] < 0 THEN [state[1], state[2] + 1, state[3]]
                                           ELSE [state[1] + 1, state[2], state[3] + posting[1]] END
           ) AS state
    FROM {{postings}}
    GROUP BY account
)
SELECT account, state[1] AS accepted, state[2] AS refused, state[3] AS balance FROM folded
