SELECT *, printf('{"count":%d,"balance":%d,"time":"%s"}', posting_count, balance,
                 replace(strftime(latest_time, '%Y-%m-%dT%H:%M:%S.%gZ'), '.000Z', 'Z')) AS msg_value
FROM {{balances}}
