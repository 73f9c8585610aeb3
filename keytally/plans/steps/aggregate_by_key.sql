SELECT * FROM {{balances}}
