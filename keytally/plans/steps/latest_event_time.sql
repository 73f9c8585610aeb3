SELECT account, latest_time FROM {{balances}}
