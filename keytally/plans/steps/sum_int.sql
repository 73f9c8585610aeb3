SELECT account, balance FROM {{balances}}
